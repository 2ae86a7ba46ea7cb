import json
import pytest

from tests.conftest import tables
from tests.oracle import assert_same, duck_rows
from tributary.operators import reports
from tributary.plans import investments as inv
from tributary.plans.sql import expected_sql

QUERIES = [
    "period_mean_investment",
    "top_municipality",
    "bottom_municipalities",
    "top_municipality_totals",
    "municipality_totals",
    "municipality_year_totals",
    "yearly_investment_summary",
    "yearly_top_municipality",
    "state_investment_totals",
    "investment_report",
    "clean_investments",
    "investments_json_roundtrip",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, name, scale):
    df = getattr(inv, name)(spark, tables(scale))
    assert assert_same(df, expected_sql(name), tables(scale)) > 0


# Small hand-built rows: null amounts, a null code, ties, labels with spaces.
ROWS = [
    ("2010", 1, 100.0),
    ("2011", 1, 50.0),
    ("2010", 2, 30.0),
    ("2011", 3, None),
    ("2012", 2, 500.0),
    ("2009", 4, 150.0),
    ("2011 ", 5, 7.0),
    (None, None, 1.0),
]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(ROWS, "ano string, municipio_ibge bigint, valor double")


def test_period_mean_counts_null_amount_rows(small):
    out = reports.period_mean(small, "valor", "ano", ["2010", "2011"]).collect()
    assert out[0][0] == pytest.approx(180.0 / 4)


def test_period_mean_of_nothing_is_null(small):
    out = reports.period_mean(small, "valor", "ano", ["1900"]).collect()
    assert out[0][0] is None


def test_bottom_puts_null_totals_first_and_breaks_ties_by_code(small):
    out = reports.ranked_groups(small, "municipio_ibge", "valor", 10, descending=False).collect()
    assert [r.municipio_ibge for r in out] == [3, None, 5, 1, 4, 2]
    assert [r.position for r in out] == [1, 2, 3, 4, 5, 6]


def test_top_group(small):
    assert reports.top_group(small, "municipio_ibge", "valor").collect()[0][0] == 2


def test_one_pass_report_scans_once(small):
    report = reports.one_pass_report(small, "municipio_ibge", "valor", "ano", ["2010", "2011"])
    row = report.collect()[0]
    assert row.mean_valor_2010_2011 == pytest.approx(45.0)
    assert row.top_municipio_ibge == 2
    assert row.bottom_municipios == [3, None, 5, 1, 4, 2]


def test_one_pass_report_reads_parquet_once(spark):
    report = inv.investment_report(spark, tables("sf0.001"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    # The totals were computed once, into the checkpoint; the answers read it.
    assert "Scan parquet" not in plan and "investments" not in plan, plan
    assert report.count() == 1


def test_report_job_writes_one_row(spark, tmp_path):
    src = tmp_path / "records"
    from tributary.sources.json_files import write_json_array_documents
    write_json_array_documents(spark.read.parquet(tables("sf0.001") + "/investments.parquet"), str(src))
    out = inv.run_investment_report(spark, str(src), str(tmp_path / "report"))
    expected = inv.investment_report(spark, tables("sf0.001")).collect()
    assert out.collect() == expected


def test_top_per_group_prefers_null_code_on_ties(spark):
    df = spark.createDataFrame([("y", None, 5.0), ("y", 1, 5.0), ("y", 2, 1.0)], "ano string, municipio_ibge bigint, valor double")
    row = reports.top_per_group(df, "ano", "municipio_ibge", "valor").collect()[0]
    assert row.municipio_ibge is None and row.total == 5.0


def test_state_codes_floor(spark):
    df = spark.createDataFrame([("y", 3550308, 1.0), ("y", 3509502, 2.0), ("y", None, 4.0)], "ano string, municipio_ibge bigint, valor double")
    rows = reports.prefix_totals(df, "municipio_ibge", "valor", 100000, "state_code").collect()
    assert [(r.state_code, r.n_municipalities, r.n_records, r.total_valor) for r in rows] == [(35, 2, 2, 3.0)]


def test_clean_records_trim_only_spaces(spark):
    df = spark.createDataFrame(
        [(" 2011 ", 1, 1.0), ("2010.0", 2, 2.0), ("2011\n", 3, 3.0), ("20111", 4, None),
         ("0999", None, 5.0), (None, None, 6.0), ("２０１１", 5, 7.0)],
        "ano string, municipio_ibge bigint, valor double",
    )
    rows = [tuple(r) for r in inv.usable_records(df).collect()]
    assert rows == [
        (2011, 1, 1.0, True, None),
        (None, 2, 2.0, False, "bad_year"),
        (None, 3, 3.0, False, "bad_year"),
        (None, 4, None, False, "bad_year"),
        (999, None, 5.0, False, "no_municipality"),
        (None, None, 6.0, False, "bad_year"),
        (None, 5, 7.0, False, "bad_year"),
    ]


def test_clean_job_splits_tables_by_ok(spark, tmp_path):
    out = str(tmp_path / "clean")
    records = spark.read.parquet(tables("odd") + "/investments.parquet")
    both = inv.clean_investments_job(spark, records, out)
    clean = spark.read.parquet(out + "/ok=true")
    quarantine = spark.read.parquet(out + "/ok=false")
    assert clean.count() + quarantine.count() == records.count() == both.count()
    assert clean.where("reason is not null or year is null or municipio_ibge is null").count() == 0
    assert quarantine.where("reason is null").count() == 0


def test_json_roundtrip_is_bit_exact(spark):
    back = inv.investments_json_roundtrip(spark, tables("odd"))
    src = spark.read.parquet(tables("odd") + "/investments.parquet")
    assert back.schema.simpleString() == "struct<ano:string,municipio_ibge:bigint,valor:double>"
    # Text of the double keeps -0.0 apart from 0.0, which value comparison would not.
    exact = "ano, municipio_ibge, cast(valor as string) as valor"
    assert back.selectExpr(*exact.split(", ")).exceptAll(src.selectExpr(*exact.split(", "))).count() == 0
    assert src.selectExpr(*exact.split(", ")).exceptAll(back.selectExpr(*exact.split(", "))).count() == 0
    assert back.count() == src.count()


def test_json_documents_are_arrays_one_per_partition(spark, tmp_path):
    from tributary.sources.json_files import write_json_array_documents

    src = spark.read.parquet(tables("odd") + "/investments.parquet").repartition(3)
    path = str(tmp_path / "docs")
    write_json_array_documents(src, path)
    import json
    import os

    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 3
    total = 0
    for f in parts:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            text = fh.read()
        assert text.startswith("[") and text.rstrip().endswith("]") and text.count("\n") > 1
        total += len(json.loads(text))
    assert total == src.count()


def test_report_reads_every_record_of_lines_and_documents(spark, tmp_path):
    from tributary.cli import parser, start

    rows = [{"ano": "2010", "municipio_ibge": 1, "valor": 1.0}, {"ano": "2011", "municipio_ibge": 2, "valor": 3.0}]
    (tmp_path / "lines.json").write_text("\n".join(json.dumps(r) for r in rows))
    (tmp_path / "document.json").write_text(json.dumps(rows, indent=1))
    reports = []
    for name, form in (("lines", "json-lines"), ("document", "json")):
        start(spark, parser().parse_args(["investment-report", str(tmp_path / f"{name}.json"), str(tmp_path / name), "--format", form]))
        reports.append(spark.read.parquet(str(tmp_path / name)).collect())
    assert reports[0] == reports[1] and reports[0][0][0] == 2.0


def test_estimated_municipalities_are_close_to_the_exact_number(spark):
    for scale in ("odd", "sf0.01"):
        _, rows = duck_rows("SELECT ano, count(DISTINCT municipio_ibge) FROM investments WHERE ano IS NOT NULL GROUP BY ano", tables(scale))
        found = {r["ano"]: r["n_municipalities"] for r in inv.approx_distinct_municipalities_by_year(spark, tables(scale)).collect()}
        assert found.keys() == dict(rows).keys()
        assert all(found[year] == n if n < 100 else abs(found[year] - n) <= 0.05 * n for year, n in rows)
