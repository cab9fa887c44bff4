"""Text sources: JSON log lines and CSV exports with damage, written for the tests."""

import datetime as dt

import pytest

from shiprisk.operators.monitoring import REQUIRED_LOG_FIELDS
from shiprisk.sources import exports, log_lines
from shiprisk.sources.schemas import RAW_TABLES
from shiprisk.sources.tables import MissingTableError, read_table


def test_log_lines_tell_absent_fields_from_null_ones(spark, tmp_path):
    full = ", ".join(f'"{c}": null' for c in REQUIRED_LOG_FIELDS if c not in ("event_id", "request_ts", "risk_band"))
    lines = ['{"event_id": "whole", "request_ts": "2022-03-01T10:00:00.123456Z", "risk_band": "low", ' + full + "}", "", "   ",
             '{"event_id": "no band", "request_ts": null, "http_status": 500, ' + full.replace('"http_status": null, ', "") + "}",
             '{"event_id": "broken", "request_ts": "2022-03-01T10:00:00Z"', "no json", '{"event_id": "bad type", "http_status": "many"}']
    (tmp_path / "log.jsonl").write_text("\n".join(lines))
    log, broken = log_lines.load_log_lines(spark, f"{tmp_path}/log.jsonl", f"{tmp_path}/out")
    got = log_lines.incomplete_lines(log, REQUIRED_LOG_FIELDS).collect()
    assert [(r["event_id"], r["http_status"], r["missing_fields"]) for r in got] == [("no band", 500, ["risk_band"])]
    assert sorted(r[0] for r in broken.collect()) == sorted([lines[4], lines[5], lines[6]])
    whole = log.where("event_id = 'whole'").first()
    assert whole["request_ts"] == dt.datetime(2022, 3, 1, 10, 0, 0, 123456) and whole["risk_band"] == "low"
    assert {"window", "proba", "seed"} <= set(whole["absent_fields"])


def test_a_log_that_does_not_exist_is_empty(spark, tmp_path):
    log, broken = log_lines.load_log_lines(spark, f"{tmp_path}/none.jsonl", f"{tmp_path}/out")
    assert log.count() == broken.count() == 0


@pytest.fixture
def export_dir(tmp_path):
    """One made-up sound row in every export; damage is added by the tests."""
    for name, schema in RAW_TABLES.items():
        row = ",".join("1" if f.dataType.typeName() in ("long", "double") else '"x"' for f in schema.fields)
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names) + "\n" + row + "\n")
    return tmp_path


def test_damaged_rows_are_set_aside(spark, export_dir):
    rows = ['p1,"a ""quoted"", name\r\nin two lines",10,,3,1.5,1,2,3', 'p2,"  ",,"",1,1,1,1,1', 'p3,"",,,,,,,', "p4,x,1,2,3,4,5,6", "p5,x,1,2,3,4,5,6,7,8",
            'p6,x,1,2,3,"12,5",1,2,3', "p7,x,1.5,2,3,4,5,6", "p8,ünï,1,2,3,1e3,1,2,3"]
    with open(export_dir / "product_catalog.csv", "a", newline="") as f:
        f.write("\n".join(rows) + "\n")
    report = {r["table_name"]: r for r in exports.import_exports(spark, str(export_dir), f"{export_dir}/out").collect()}
    r = report["product_catalog"]
    assert (r["rows_read"], r["rows_loaded"], r["short_rows"], r["bad_value_rows"]) == (9, 4, 3, 2)
    loaded = {r["product_id"]: r for r in read_table(spark, f"{export_dir}/out", "product_catalog").collect()}
    assert set(loaded) == {"x", "p1", "p3", "p8"}
    assert loaded["p1"]["product_category_name"] == 'a "quoted", name\r\nin two lines' and loaded["p1"]["product_description_lenght"] is None
    assert loaded["p3"]["product_category_name"] == "" and loaded["p8"]["product_weight_g"] == 1000.0
    assert r["null_values"] == 1 + 7 and r["characters"] == sum(len(x["product_id"]) + len(x["product_category_name"]) for x in loaded.values())
    damaged = {r["product_id"]: r["reason"] for r in spark.read.parquet(f"{export_dir}/out/damaged/product_catalog").collect()}
    assert damaged == {"p2": "bad_value", "p4": "field_count", "p5": "field_count", "p6": "bad_value", "p7": "field_count"}
    # A second load replaces the first.
    again = exports.import_exports(spark, str(export_dir), f"{export_dir}/out").collect()
    assert {r["table_name"]: r for r in again} == report and read_table(spark, f"{export_dir}/out", "product_catalog").count() == 4


def test_a_missing_export_fails(spark, export_dir):
    (export_dir / "merchants.csv").rename(export_dir / "other.csv")
    with pytest.raises(MissingTableError, match="merchants"):
        exports.import_exports(spark, str(export_dir), f"{export_dir}/out")
    assert not (export_dir / "out").exists()
