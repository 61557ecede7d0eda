"""Tests that parsing an export uses less scratch space than the export itself. The rows are synthetic."""

from hashlib import md5

from starwright.sources import files, workspace
from starwright.sources.exports import parse_export
from starwright.sources.parquet import create_table
from tests.support import assert_same_rows


def test_total_scratch_size_is_smaller_than_export(spark, tmp_path, monkeypatch):
    rows = [
        (md5(str(number).encode()).hexdigest(), "delivered", number % 7)
        for number in range(20_000)
    ]
    export_path, sizes = tmp_path / "export.csv", []
    export_path.write_text(
        "id,status,parcels\n"
        + "".join(f"{key},{status},{parcels}\n" for key, status, parcels in rows)
    )

    def create_table_spy(df, path, **options):
        table = create_table(df, path, **options)
        sizes.append(files.get_size_bytes(spark, path))
        return table

    monkeypatch.setattr(workspace, "create_table", create_table_spy)
    assert_same_rows(
        parse_export(
            spark, str(export_path), "id string, status string, parcels int"
        ).rows,
        rows,
    )
    assert 0 < sum(sizes) < export_path.stat().st_size
