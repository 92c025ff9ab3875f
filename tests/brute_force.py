"""Row-by-row reference implementations of the analyses that cannot be expressed in plain SQL."""

import math
from collections import Counter, defaultdict
from itertools import pairwise


def group_events_by_key(rows: list[dict], key: str = "user_id") -> dict:
    grouped = defaultdict(list)
    valid_rows = (
        row for row in rows if row[key] is not None and row["event_time"] is not None
    )
    for row in sorted(valid_rows, key=lambda row: (row["event_time"], row["seq"])):
        grouped[row[key]].append(row)
    return grouped


def bursts(logins: list[dict], span: int, min_failures: int) -> list[list[dict]]:
    closed_bursts = []
    for events in group_events_by_key(logins).values():
        burst = []
        for event in events:
            if burst and event["event_time"] > burst[0]["event_time"] + span:
                closed_bursts.append(burst)
                burst = []
            burst = [*burst, event] if event["event_type"] == "fail" else []
        closed_bursts.append(burst)
    return [burst for burst in closed_bursts if len(burst) >= min_failures]


def match_one_to_one(orders: list[dict], receipts: list[dict]) -> list[tuple]:
    rows = [
        (row["event_time"], 0, row["seq"], row["tx_id"])
        for row in orders
        if row["tx_id"]
    ]
    rows += [(row["event_time"], 1, row["seq"], row["tx_id"]) for row in receipts]
    result, pending = [], {}

    def make_unpaired_result(status, row):
        _, side, seq, tx_id = row
        return status, tx_id, *((None, seq) if side else (seq, None)), None

    for row in sorted(row for row in rows if row[0] is not None):
        previous = pending.pop(row[3], None)
        if not row[3]:
            result.append(make_unpaired_result("unmatched", row))
        elif previous and previous[1] != row[1]:
            payment, receipt = (previous, row) if row[1] else (row, previous)
            result.append(
                ("matched", row[3], payment[2], receipt[2], receipt[0] - payment[0])
            )
        else:
            result += [make_unpaired_result("replaced", previous)] if previous else []
            pending[row[3]] = row
    return result + [make_unpaired_result("unmatched", row) for row in pending.values()]


def reconcile_payments(orders: list[dict], receipts: list[dict]) -> list[tuple]:
    rows = [row | {"side": 0} for row in orders if row["tx_id"]] + [
        row | {"side": 1} for row in receipts
    ]
    valid_rows = (row for row in rows if row["event_time"] is not None)
    result = []
    pending = {}
    unmatched_statuses = ("unmatched_payment", "unmatched_receipt")

    def add_result(status, *records):
        sides = [(None, None, None)] * 2
        for row in records:
            sides[row["side"]] = (
                row["seq"],
                row[("order_id", "pay_channel")[row["side"]]],
                row["event_time"],
            )
        result.append((status, records[0]["tx_id"], *sides[0], *sides[1]))

    for row in sorted(
        valid_rows, key=lambda row: (row["event_time"], row["side"], row["seq"])
    ):
        previous = pending.pop(row["tx_id"], None)
        if previous and (
            not row["tx_id"]
            or row["event_time"] - previous["event_time"] > (5, 3)[previous["side"]]
        ):
            add_result(unmatched_statuses[previous["side"]], previous)
        elif previous and previous["side"] == row["side"]:
            add_result("replaced", previous)
        elif previous:
            add_result("matched", previous, row)
            continue
        pending[row["tx_id"]] = row
    for row in pending.values():
        add_result(unmatched_statuses[row["side"]], row)
    return result


def find_linked_accounts(
    logins: list[dict], max_users_per_ip: int = 20
) -> dict[int, set]:
    users_by_ip = defaultdict(set)
    for row in logins:
        if row["event_type"] == "success" and row["user_id"] is not None and row["ip"]:
            users_by_ip[row["ip"]].add(row["user_id"])
    return build_adjacency(
        users for users in users_by_ip.values() if len(users) <= max_users_per_ip
    )


def build_adjacency(groups) -> dict[int, set]:
    adjacency = defaultdict(set)
    for group in groups:
        for node in group if len(group) > 1 else ():
            adjacency[node] |= set(group)
    return dict(adjacency)


def nearest_sources(adjacency: dict[int, set], sources) -> dict[int, tuple]:
    labels = {source: (0, source) for source in sources}
    frontier = dict(labels)
    while frontier:
        next_frontier = {}
        for node, (hops, source) in sorted(frontier.items(), key=lambda item: item[1]):
            for neighbor in adjacency.get(node, set()) - labels.keys():
                next_frontier.setdefault(neighbor, (hops + 1, source))
        labels |= next_frontier
        frontier = next_frontier
    return labels


def components(adjacency: dict[int, set]) -> dict[int, int]:
    component_ids = {}
    for node in sorted(adjacency):
        if node not in component_ids:
            component_ids |= dict.fromkeys(nearest_sources(adjacency, [node]), node)
    return component_ids


def compute_navigation_rank(activity: list[dict]) -> dict[int, tuple]:
    page_views = [
        row
        for row in activity
        if row["behavior"] == "pv" and row["item_id"] is not None
    ]
    edges = [
        (first["item_id"], second["item_id"])
        for events in group_events_by_key(page_views).values()
        for first, second in pairwise(events)
        if first["item_id"] != second["item_id"]
        and second["event_time"] - first["event_time"] <= 1800
    ]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    items = out_degree.keys() | in_degree.keys()
    scores = {item: 1 / len(items) for item in items}
    for _ in range(20):
        contributions = dict.fromkeys(
            items, sum(scores[item] / len(items) for item in items - out_degree.keys())
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            item: 0.15 / len(items) + 0.85 * contributions[item] for item in items
        }
    return {item: (in_degree[item], scores[item]) for item in items}


def compute_anomaly_scores(logins: list[dict]) -> dict[int, float]:
    def get_day_part(event):
        return event["event_time"] % 86_400 // 14_400

    scores = {}
    for events in group_events_by_key(logins).values():
        for index, event in enumerate(events):
            successes = [
                earlier
                for earlier in events[:index]
                if earlier["event_type"] == "success"
            ]
            failures = [
                earlier for earlier in events[:index] if earlier["event_type"] == "fail"
            ]
            scores[event["seq"]] = (
                math.log2(
                    (len(successes) + 1)
                    / (sum(login["ip"] == event["ip"] for login in successes) + 1)
                )
                + math.log2(
                    (len(successes) + 1)
                    / (
                        sum(
                            get_day_part(login) == get_day_part(event)
                            for login in successes
                        )
                        + 1
                    )
                )
                / 2
                + math.log2(
                    1
                    + sum(
                        event["event_time"] - failure["event_time"] < 600
                        for failure in failures
                    )
                )
            )
    return scores
