"""Warehouse build gate, mart tables and CSV export selection on the ten-row edge lake."""

import os
import uuid

import pytest

from requestflow.operators import quality
from requestflow.plans.warehouse import build_warehouse, create_database, export_tables, exportable_tables
from tests.edge_rows import edge_lake


@pytest.fixture
def database(spark, scratch):
    name = "t_" + uuid.uuid4().hex[:10]
    create_database(spark, name, f"{scratch}/warehouse")
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_build_writes_marts_and_gate_keeps_them(spark, database, scratch):
    passing = edge_lake(spark).where("unique_key != 'k9'")
    result = build_warehouse(spark, passing, database, work_dir=f"{scratch}/b1")
    assert result.published
    before = sorted(spark.table(f"{database}.mart_geo_borough_overall").collect())
    assert [r["borough"] for r in before] == ["BRONX", "QUEENS"]

    with pytest.raises(quality.CheckFailed) as err:
        build_warehouse(spark, edge_lake(spark), database, work_dir=f"{scratch}/b2")
    assert {r["check"] for r in err.value.summary_rows if r["status"] == "error"} == {
        "raw_not_null_created_date",
        "staged_not_null_created_date",
    }
    assert sorted(spark.table(f"{database}.mart_geo_borough_overall").collect()) == before


def test_export_selects_marts_then_enriched_table(spark, database, scratch):
    passing = edge_lake(spark).where("unique_key != 'k9'")
    build_warehouse(spark, passing, database, work_dir=f"{scratch}/b1")
    spark.table(f"{database}.mart_geo_borough_overall").createOrReplaceTempView("mart_view_not_exported")
    names = exportable_tables(spark, database)
    assert names == sorted(names) and len(names) == 5

    manifest = {r["table_name"]: r["rows"] for r in export_tables(spark, database, f"{scratch}/csv").collect()}
    assert set(manifest) == set(names)
    for name, rows in manifest.items():
        with open(f"{scratch}/csv/{name}.csv", encoding="utf-8") as fh:
            assert sum(1 for _ in fh) == rows + 1
    visible = [f for f in os.listdir(f"{scratch}/csv") if not f.startswith(".")]
    assert sorted(visible) == sorted(f"{n}.csv" for n in names)

    build_warehouse(spark, passing, database, enriched_as_table=True, work_dir=f"{scratch}/b2")
    with_enriched = exportable_tables(spark, database, enriched_is_table=True)
    assert len(with_enriched) == 6 and with_enriched[-1] == "int_requests_enriched"
