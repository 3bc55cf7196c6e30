"""Tests that each job can be run from the command line."""

import pytest

from tests.made_up import csv_line, timestamp_at, make_report, write_parquet
from wakeline.cli import main
from wakeline.schemas import CORRECTIONS_SCHEMA, LOADED_FEED_SCHEMA


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `~` to `tmp_path`."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def count(spark, tmp_path):
    """Return a function that counts the rows of a Parquet table under `tmp_path`."""
    return lambda name: spark.read.parquet(str(tmp_path / name)).count()


def test_builds_layers_individually_and_via_refresh(run, count, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "\n".join(["header", *(csv_line(make_report(second)) for second in (1, 1, 2))])
    )
    run("bronze --raw ~/raw.csv --bronze ~/bronze")
    run("silver --bronze ~/bronze --silver ~/silver")
    run("dimensions --silver ~/silver --gold ~/gold")
    run("fact --silver ~/silver --gold ~/gold")
    run("fact --silver ~/silver --gold ~/gold --with-keys")
    run("export --gold ~/gold")
    run("publish --silver ~/silver --releases ~/releases --version 4")
    run("refresh --raw ~/raw.csv --root ~/lake --refresh-id monday")
    assert count("bronze") == 3
    assert count("gold/dim_time.parquet") == count("lake/gold/dim_time.parquet") == 2
    assert (
        count("releases/versions/4/fact_ship_movements")
        == count("gold/fact_with_keys")
        == 2
    )

    correction = make_report(
        1, correction_id=1, issued_at=timestamp_at(9), correction_kind="retract"
    )
    write_parquet(tmp_path / "notices", [correction], CORRECTIONS_SCHEMA)
    run(
        "correct --silver ~/silver --notices ~/notices --table ~/corrected --unmatched ~/unmatched"
    )
    assert count("corrected") == 1

    run("snapshot --silver ~/silver --snapshots ~/snapshots --load-id 1")
    run("snapshot --silver ~/corrected --snapshots ~/snapshots --load-id 2")
    run("diff --snapshots ~/snapshots --between 1 5 --output ~/changes")
    run("combine --main ~/corrected --second ~/silver --table ~/combined")
    assert (count("changes"), count("combined")) == (1, 2)


def test_loads_are_merged_streamed_and_compacted(run, count, tmp_path):
    for second in (1, 2):
        write_parquet(
            tmp_path / "landing" / f"{second}.parquet",
            [make_report(0), make_report(second)],
            LOADED_FEED_SCHEMA,
        )
    run("load silver --reports ~/landing --table ~/merged")
    run(
        "stream silver --landing ~/landing --table ~/streamed --checkpoint ~/checkpoint --files-per-batch 1"
    )
    assert len(list(tmp_path.glob("streamed/*/part-*"))) == 2
    run("compact --table ~/streamed")
    assert len(list(tmp_path.glob("streamed/*/part-*"))) == 1
    assert count("merged") == count("streamed") == 3


def test_runs_query_by_name(run, count, awkward_data):
    run(f"query csv_quarantine --data {awkward_data} --output ~/result")
    run(
        f"quarantine --lines {awkward_data}/ais_csv_lines.parquet --accepted ~/accepted --quarantined ~/faulty"
    )
    assert count("result") == count("faulty") < count("accepted")


def test_speeding_stream_requires_zones(run):
    with pytest.raises(SystemExit):
        run(
            "stream speeding --landing ~/landing --table ~/alerts --checkpoint ~/checkpoint"
        )
