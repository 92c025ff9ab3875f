"""Small logs that cover the edge cases of every rule. All rows, including malformed lines, are synthetic."""

import random
from datetime import datetime, timedelta

from eventlens.sources.logs import LOGS

# The epoch, and times just before an hour boundary, midnight and the start of daylight saving time in America.
_BASE_TIMES = [0, 3_590, 7_190, 86_390, 172_790, 1_741_485_590, 1_741_564_790]
_TIME_OFFSETS = [0, 0, 0, 0, 0, 60, 300, 900, 1_800, 3_600]
_IDS = [None, -5, 0, 13, 2**63 - 1, -(2**63), *range(20, 32)]
_LINE_CORRUPTIONS = [
    lambda line: None,
    lambda line: "",
    lambda line: line.replace(",", ";"),
    lambda line: line.rpartition(",")[0],
    lambda line: line.rpartition(",")[0] + ",",
    lambda line: line.rpartition(",")[0] + ",-7",
    lambda line: line.rpartition(",")[0] + ",9223372036854775807",
    lambda line: line.rpartition(",")[0] + ",9223372036854775808",
    lambda line: line.rpartition(",")[0] + ",\u0663",
    lambda line: line + ".0",
    lambda line: line + " ",
    lambda line: line + "\n",
    lambda line: line + ",extra,é",
    lambda line: "\ufeff" + line,
    lambda line: "+" + "0" * 30 + line,
]


class _RandomDataGenerator(random.Random):
    def time(self, jitter: int = 20) -> int | None:
        return (
            None
            if self.random() < 0.02
            else self.choice(_BASE_TIMES)
            + self.choice(_TIME_OFFSETS)
            + self.randrange(jitter)
        )

    def key(self, other_keys=_IDS, hot_key=7):
        return hot_key if self.random() < 0.4 else self.choice(other_keys)

    def word(self, *valid_values: str) -> str | None:
        word = self.choice(valid_values)
        return (
            word
            if self.random() < 0.9
            else self.choice([None, "", word.swapcase(), f" {word}"])
        )

    def arrivals(self, rows: list[tuple], unit: int = 1) -> list[tuple]:
        """Duplicate some rows, assign sequence numbers in approximate event-time order, and shuffle the result."""
        rows = rows + self.sample(rows, len(rows) // 10)
        rows.sort(
            key=lambda row: (row[-1] or 0)
            + unit * self.choice([0, 0, 0, 2, 3, 15, 70, 4_000])
        )
        numbered = [
            (index * 1_000 - 5_000 + self.randrange(1_000), *row)
            for index, row in enumerate(rows)
        ]
        return self.sample(numbered, len(numbered))


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    orders, receipts = _generate_orders_and_receipts(rng)
    logs = {
        "behavior_log": rng.arrivals(_generate_activity(rng)),
        "marketing_log": rng.arrivals(_generate_marketing(rng), unit=1_000),
        "ad_click_log": rng.arrivals(_generate_clicks(rng)),
        "login_log": rng.arrivals(_generate_logins(rng)),
        "order_log": rng.arrivals(orders),
        "receipt_log": rng.arrivals(receipts),
    }
    logs["marketing_log"] += rng.choices(logs["marketing_log"][:20], k=60)
    clicker_reviews = [
        (rng.choice(_IDS[1:]), rng.word("fraud", "genuine"), rng.time())
        for _ in range(25)
    ]
    other_tables = {
        "raw_log_lines": _generate_raw_lines(rng, logs),
        "clicker_reviews": clicker_reviews,
        "events": _generate_events(rng),
    }
    reviewed_logins = rng.choices(logs["login_log"], k=600)
    login_reviews = [
        (row[0], rng.word("takeover", "genuine"), rng.choice([None, 1, 1, 2]))
        for row in reviewed_logins
    ]
    arrival_times = [None, 86_399_999, *[86_400_000] * 3]
    arrivals = [
        (row[0], rng.choice(arrival_times))
        for row in logs["ad_click_log"]
        if rng.random() < 0.95
    ]
    return (
        logs
        | other_tables
        | {"login_reviews": login_reviews, "ad_click_arrivals": arrivals}
    )


def _generate_activity(rng: _RandomDataGenerator) -> list[tuple]:
    behaviors = ["pv"] * 6 + ["cart", "cart", "buy", "fav"]
    return [
        (rng.key(), rng.key(), rng.key([None, 1, 2]), rng.word(*behaviors), rng.time())
        for _ in range(900)
    ]


def _generate_marketing(rng: _RandomDataGenerator) -> list[tuple]:
    users = [None, "", *(f"device-{index}" for index in range(40))]
    times = (
        time and time * 1_000 + rng.choice([0, 1, 999])
        for time in (rng.time() for _ in range(150))
    )
    behaviors = ("BROWSE", "CLICK", "PURCHASE", "UNINSTALL")
    channels = ("store", "feed", "\U0001f6d2", "\uff5e")
    return [
        (rng.key(users, "hidden"), rng.word(*behaviors), rng.word(*channels), time)
        for time in times
    ]


def _generate_clicks(rng: _RandomDataGenerator) -> list[tuple]:
    def make_click(user, ad, time):
        return user, ad, rng.word("north", "südmark"), rng.word("port", "mill"), time

    rows = [
        make_click(rng.key(), rng.key([None, 1, 2]), rng.time()) for _ in range(200)
    ]
    for user, ad, count in [
        (7, 7, 260),
        (7, 1, 120),
        (13, 1, 185),
        (None, 1, 220),
        (20, None, 220),
    ]:
        rows += [make_click(user, ad, 86_390 + rng.randrange(20)) for _ in range(count)]
    return rows


def _generate_logins(rng: _RandomDataGenerator) -> list[tuple]:
    outcomes = ["fail"] * 9 + ["success"]
    rows = [
        (rng.key(), rng.word("a", "b", "c"), rng.word(*outcomes), rng.time())
        for _ in range(500)
    ]
    rows += [
        (7, rng.word("a", "b"), "fail", 10_600 + rng.randrange(400)) for _ in range(300)
    ]
    rows += [(user, "gateway", "success", rng.time()) for user in range(100, 121)]
    chain = [7, *rng.sample(range(100, 160), 40), 13]
    links = (
        (user, f"proxy-{index + offset}")
        for index, user in enumerate(chain)
        for offset in (0, 1)
    )
    return rows + [(user, ip, "success", rng.time()) for user, ip in links]


def _generate_orders_and_receipts(
    rng: _RandomDataGenerator,
) -> tuple[list[tuple], list[tuple]]:
    tx_ids = [None, "", "T1", *(f"t{index}" for index in range(60))]
    orders, receipts = [], []
    for index in range(150):
        order_id = rng.key([None, *[index + 100] * 9])
        created_at = rng.time() or 5
        paid_at = max(0, created_at + rng.choice([-1, 0, 1, 60, 899, 900, 901, 90_000]))
        tx_id = rng.key(tx_ids, "busy")
        if rng.random() < 0.9:
            orders.append((order_id, rng.word("create"), "", created_at))
        if rng.random() < 0.8:
            orders.append(
                (order_id, rng.word("pay", "pay", "pay", "refund"), tx_id, paid_at)
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            received_at = max(0, paid_at + rng.choice([-6, -4, -3, 0, 5, 6, 500]))
            receipts.append((tx_id, rng.word("card", "wallet"), received_at))
    for index in range(80):
        paid_at, delay = (50_000, 600) if index < 20 else (250_000, 1)
        orders.append((1_000 + index, "pay", f"bank-{index}", paid_at))
        receipts.append((f"bank-{index}", "bank", paid_at + delay))
    return orders + [(7, "pay", "t1", None)], receipts + [("t1", "card", None)]


def _generate_raw_lines(
    rng: _RandomDataGenerator, logs: dict[str, list[tuple]]
) -> list[tuple]:
    lines = [
        ("Login", "clean.csv", "1,a,fail,5"),
        ("behavior", "dirty.csv", "1,2,2147483648,pv,5"),
    ]
    for label, log in LOGS.items():
        texts = [
            ",".join(map(str, row[1:])) for row in logs[log.name] if None not in row
        ][:150]
        lines += [(label, "clean.csv", text) for text in texts]
        lines += [
            (label, "dirty.csv", corrupt(text))
            for corrupt in _LINE_CORRUPTIONS
            for text in rng.sample(texts, 3)
        ]
    return [(seq, *line) for seq, line in enumerate(rng.sample(lines, len(lines)))]


def _generate_events(rng: _RandomDataGenerator) -> list[tuple]:
    def to_timestamp(time):
        return time and datetime(1970, 1, 1) + timedelta(
            seconds=time, microseconds=rng.choice([0, 999_999])
        )

    return [
        (index // 2, to_timestamp(rng.time()), rng.word("view", "click"))
        for index in range(200)
    ]
