"""Raw CSV files are read by header name, with misfits reported and set to null."""

import datetime as dt

import pytest

from panelcast.plans import ingest

HEADER = "Date,Store,CPI,Weekly_Sales,Holiday_Flag,Temperature,Fuel_Price,Unemployment"


def test_values_are_trimmed_typed_and_reported(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("\n".join([
        HEADER,
        '" 5/2/2010 ",1, 211.1 ,10.5,1,NA,2.5,',
        "31-02-2010,2,NaN,ten,7,1.0,2.0,3.0",
        "31-02-2010,2,NaN,ten,7,1.0,2.0,3.0"]) + "\n")
    got = ingest.read_sales_csv(spark, str(tmp_path / "sales.csv"), str(tmp_path / "out")).collect()
    bad = (2, None, None, None, 1.0, 2.0, None, 3.0)
    assert sorted(map(tuple, got)) == [(1, dt.date(2010, 2, 5), 10.5, "Holiday", None, 2.5, 211.1, None), bad, bad]
    assert [r["Weekly_Sales"] for r in spark.read.parquet(str(tmp_path / "out/misfit_lines")).collect()] == ["ten"] * 2


def test_missing_column_fails(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("Date,Store\n05-02-2010,1\n")
    with pytest.raises(ValueError, match="Weekly_Sales"):
        ingest.read_sales_csv(spark, str(tmp_path / "sales.csv"), str(tmp_path / "out"))
