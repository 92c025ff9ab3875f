import inspect

import pytest

from eventlens.catalog import BATCH_JOBS, STREAM_JOBS
from eventlens.cli import build_parser, main
from eventlens.sources.logs import AD_CLICKS, DATASETS
from eventlens.storage.tables import read_table
from tests.support import to_multiset, write_input_batch, write_input_lines, with_seq

pytestmark = pytest.mark.usefixtures("few_partitions")


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in [*STREAM_JOBS, *BATCH_JOBS, "ingest", "marketing_stream_archive"]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output PATH" in capsys.readouterr().out


def test_batch_job_parameters_match_known_table_names():
    for job in BATCH_JOBS.values():
        assert set(inspect.getfullargspec(job).args) <= {*DATASETS, "events", "output"}


@pytest.mark.parametrize("options", ["--lateness -1", "--drain", "--slide 0"])
def test_rejects_invalid_options_before_writing_output(tmp_path, options):
    with pytest.raises(ValueError):
        main(
            f"hot_items_job --input {tmp_path} --output {tmp_path}/out {options}".split()
        )
    assert not (tmp_path / "out").exists()


def test_stream_job_accepts_two_inputs_and_parameters(tmp_path, capsys):
    write_input_lines(tmp_path / "orders", "1,create,,90", "1,pay,abc123,100")
    write_input_lines(tmp_path / "receipts", "abc123,card,130")
    input_args = f"--order-log {tmp_path}/orders --receipt-log {tmp_path}/receipts/part-000.csv --input-format csv"
    main(
        f"payment_reconciliation_job {input_args} --output {tmp_path}/out --late 30".split()
    )
    main(f"show --input {tmp_path}/out/matched".split())
    assert "abc123" in capsys.readouterr().out


def test_batch_result_is_published_as_table(spark, tmp_path):
    write_input_batch(
        tmp_path / "in",
        AD_CLICKS,
        with_seq([(1, ad, "north", "port", 5) for ad in (7, 8)]),
    )
    main(
        f"screened_clicks --input {tmp_path}/in --output {tmp_path}/out --keys user_id --limit 1".split()
    )
    assert to_multiset(
        read_table(spark, f"{tmp_path}/out").select("ad_id")
    ) == to_multiset([(7,)])
    main(
        f"export --input {tmp_path}/out --output {tmp_path}/export --sink json --label clean".split()
    )
    assert to_multiset(
        spark.read.json(f"{tmp_path}/export").select("label", "ad_id")
    ) == to_multiset([("clean", 7)])


def test_batch_job_reads_csv_and_writes_its_own_tables(spark, tmp_path):
    write_input_lines(tmp_path / "in", *["1,7,north,port,5"] * 3)
    main(
        f"blacklist_table_merge --input {tmp_path}/in --input-format csv --output {tmp_path}/out --limit 1".split()
    )
    main(f"compact --input {tmp_path}/out/blacklist".split())
    assert to_multiset(
        read_table(spark, f"{tmp_path}/out/blacklist").select(
            "user_id", "excess_clicks"
        )
    ) == to_multiset([(1, 2)])
