import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tallyhouse.operators import segmentation
from tallyhouse.plans import sales
from tallyhouse.plans.sales import sql
from tallyhouse.plans.sales.features import FEATURE_CATEGORIES
from tallyhouse.plans.sales.ledger import CATEGORIES, FILE_HEADERS, MEASURES
from tallyhouse.plans.sales.segments import CLIENT_MEASURES, DESCRIPTIVE_CATEGORIES
from tallyhouse.sources.delimited import Dialect
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import get_file_fields
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.extracts import read_rows, write_delimited, write_lines
from tests.running import bytes_read


def write_ledger_file(
    data_dir, target_dir, fields=("line_id", *get_file_fields("shoe_ledger"))
) -> str:
    headers = {name: header for header, name in FILE_HEADERS.items()}
    lines = (
        [line[name] for name in fields] for line in read_rows(data_dir, "shoe_ledger")
    )
    return write_delimited(
        target_dir / "sales export.csv",
        [headers.get(name, name.title()) for name in fields],
        lines,
    )


def test_cleaning_reports_line_counts_and_overwrites_on_rerun(spark, any_dir, tmp_path):
    ledger_file = write_ledger_file(any_dir, tmp_path)
    sales.run_ledger_cleaning(spark, ledger_file, str(tmp_path / "output"))
    clean_df, input_count, output_count = sales.run_ledger_cleaning(
        spark, ledger_file, str(tmp_path / "output")
    )
    assert_matches_sql(clean_df, sql.CLEAN_LINES, any_dir)
    assert (input_count, output_count) == (
        len(read_rows(any_dir, "shoe_ledger")),
        clean_df.count(),
    )


def test_cleaning_reads_sales_file_once(spark, sample_dir, tmp_path):
    ledger_file = write_ledger_file(sample_dir, tmp_path)
    bytes_before = bytes_read(spark)
    sales.run_ledger_cleaning(spark, ledger_file, str(tmp_path / "output"))
    assert 1 <= (bytes_read(spark) - bytes_before) / os.path.getsize(ledger_file) < 1.5


@pytest.mark.parametrize("multiline", [False, True])
def test_cleaning_counts_duplicate_malformed_and_null_id_lines(
    spark, tmp_path, multiline
):
    # Synthetic sales lines with deliberate data quality issues.
    header = ",".join(
        ["line_id", *CATEGORIES, "pares", "T.cajas", "Pago($)", "Total($)", "Desc($)"]
    )
    categories = "a,b,c,d,e,f,g, "
    valid_lines = [
        f"1,{categories},1,2,3,4,5",
        f"1,{categories},1,2,3,4,5",
        f",{categories},1,2,3",
        f"?,{categories},1,2,3,?,NaN,surplus",
    ]
    invalid_lines = [
        f"2,{categories},NaN,2,3,4,5",
        f"3,{categories},1,2,$3,4,5",
        "4,,b,c,d,e,f,g,h,1,2,3,4,5",
        "5,a",
        "," * 13,
    ]
    for lines, line_ids in [
        ([*valid_lines, *invalid_lines], [1, 1, None, None]),
        (invalid_lines, []),
    ]:
        ledger_file = write_lines(
            tmp_path / f"{len(lines)} lines.csv", header, "", *lines
        )
        result = sales.run_ledger_cleaning(
            spark, ledger_file, str(tmp_path / "output"), Dialect(multiline=multiline)
        )
        assert_rows(
            result.lines,
            [(line_id, *categories.split(","), 1.0, 2.0, 3.0) for line_id in line_ids],
        )
        assert (result.lines_before, result.lines_after) == (len(lines), len(line_ids))


def test_cleaning_respects_session_config_and_leaves_session_usable_for_ml(
    spark, rough_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    clean_df = sales.run_ledger_cleaning(
        session, write_ledger_file(rough_dir, tmp_path), str(tmp_path / "output")
    ).lines
    assert {name.split(".")[-2] for name in clean_df.inputFiles()} == {"gz"}
    labelled_df = clean_df.selectExpr("pares", "pmod(line_id, 2) AS label")
    features_df = VectorAssembler(inputCols=["pares"], outputCol="features").transform(
        labelled_df
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(features_df)
            .transform(features_df)
            .collect()
        )
        == clean_df.count()
    )


def test_cleaning_generates_line_ids_when_column_is_missing(spark, rough_dir, tmp_path):
    ledger_file = write_ledger_file(rough_dir, tmp_path, get_file_fields("shoe_ledger"))
    result = sales.run_ledger_cleaning(spark, ledger_file, str(tmp_path / "output"))
    assert result.lines.select("line_id").distinct().count() == len(
        sql_rows(sql.CLEAN_LINES, rough_dir)
    )


def test_load_ledger_files_keeps_incomplete_lines(spark, tmp_path):
    line = '?,"a, é"' + "," * 12 + ' 2 ,NaN,$3,"1,5",-1e2'
    write_lines(tmp_path / "ledger 1.csv", "FECHA DE INGRESO,T.cajas,Pago($)", line)
    ledger_df = sales.load_ledger_files(spark, str(tmp_path))
    assert ledger_df.columns[-5:] == [
        "pares",
        "total_cajas",
        "total",
        "descuento",
        "pago",
    ]
    assert_rows(
        ledger_df, [("?", "a, é", *[None] * 11, 2.0, math.nan, None, None, -100.0)]
    )


def test_quarantine_stores_all_rejected_lines_unchanged(spark, rough_dir, tmp_path):
    sales.ledger_rejected_lines(spark, rough_dir, str(tmp_path))
    clean_ids = {line["line_id"] for line in sql_rows(sql.CLEAN_LINES, rough_dir)}
    expected = [
        line.values()
        for line in read_rows(rough_dir, "shoe_ledger")
        if line["line_id"] not in clean_ids
    ]
    assert_rows(
        StoredTable(spark, f"{tmp_path}/rejected_lines").read().drop("faults"), expected
    )


def test_ledger_sketches_stay_within_error_bounds(spark, any_dir):
    lines = sql_rows(sql.CLEAN_LINES, any_dir)
    cardinalities = {
        name: len({line[name] for line in lines}) for name in sorted(CATEGORIES)
    }
    expected = [
        (name, len(lines), pytest.approx(count, rel=0.05, abs=2))
        for name, count in cardinalities.items()
    ]
    assert sorted(sales.ledger_approx_cardinality(spark, any_dir).collect()) == expected

    counts = Counter(
        (name, line[name]) for line in lines for name in ("codigo", "boleta", "cliente")
    )
    estimates = {
        row[:2]: row.count_estimate
        for row in sales.ledger_frequent_values(spark, any_dir).collect()
    }
    assert {
        value for value, count in counts.items() if count >= 0.005 * len(lines)
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert counts[value] >= 0.004 * len(lines) and abs(
            estimate - counts[value]
        ) <= 0.001 * len(lines)


def test_random_split_assigns_each_clean_line_once(spark, any_dir):
    lines = sql_rows(sql.CLEAN_LINES, any_dir)
    assignments = sorted(sales.ledger_random_split(spark, any_dir).collect())
    assert [row.line_id for row in assignments] == sorted(
        line["line_id"] for line in lines
    )
    assert assignments == sorted(sales.ledger_random_split(spark, any_dir).collect())
    for subset in (
        assignments,
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ):
        assert abs(
            sum(row.side == "training" for row in subset) - 0.7 * len(subset)
        ) <= 5 * math.sqrt(0.21 * len(subset))


@pytest.mark.parametrize("shared_slots", [segmentation.MAX_SHARED_SLOTS, 10])
def test_end_to_end_segmentation_computes_exact_silhouette(
    spark, rough_dir, tmp_path, monkeypatch, shared_slots
):
    monkeypatch.setattr(segmentation, "MAX_SHARED_SLOTS", shared_slots)
    test_lines = sql_rows(
        f"FROM ({sql.LEDGER_FEATURE_VECTORS}) WHERE side = 'test' ORDER BY line_id",
        rough_dir,
    )
    points = np.zeros((len(test_lines), test_lines[0]["width"]))
    for point, line in zip(points, test_lines):
        point[line["slots"]] = line["entries"]
    ledger_file = write_ledger_file(rough_dir, tmp_path)
    rows = sorted(
        sales.run_ledger_segmentation(
            spark, ledger_file, str(tmp_path / "output")
        ).collect()
    )
    assert [row.line_id for row in rows] == [line["line_id"] for line in test_lines]
    silhouette = brute_force.silhouette(points, [row.segment for row in rows])
    assert silhouette >= 0.35 and [row.silhouette for row in rows] == pytest.approx(
        [silhouette] * len(rows)
    )


def test_capped_segmentation_computes_silhouette_on_capped_vectors(spark, rough_dir):
    lines = sql_rows(f"{sql.CLEAN_LINES} ORDER BY line_id", rough_dir)
    train_lines = [
        line for line in lines if brute_force.hash_bucket(line["line_id"]) < 70
    ]
    test_lines = [
        line for line in lines if brute_force.hash_bucket(line["line_id"]) >= 70
    ]
    top_values = {
        name: brute_force.sort_by_frequency_desc(line[name] for line in train_lines)[:5]
        for name in FEATURE_CATEGORIES
    }
    one_hot_features = [
        (name, value) for name in top_values for value in top_values[name]
    ]
    points = [
        [line[name] == value for name, value in one_hot_features]
        + [line[name] for name in MEASURES]
        for line in test_lines
    ]
    rows = sorted(sales.ledger_capped_segmentation(spark, rough_dir, cap=5).collect())
    assert [row.line_id for row in rows] == [line["line_id"] for line in test_lines]
    assert rows[0].silhouette == pytest.approx(
        brute_force.silhouette(points, [row.segment for row in rows])
    )


def test_segment_profile_totals_reconcile_by_category_and_segment(spark, any_dir):
    payments = defaultdict(list)
    for line in sql_rows(sql.CLEAN_LINES, any_dir):
        for name in DESCRIPTIVE_CATEGORIES:
            payments[name, line[name]].append(line["pago"])
    rows = sales.ledger_segment_profiles(spark, any_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (segment, *key) for segment in range(5) for key in payments
    )
    line_counts = Counter()
    payment_totals = Counter()
    segment_sizes = Counter()
    for segment, name, category, line_count, total_payment, category_lines in rows:
        assert category_lines == len(payments[name, category])
        line_counts[name, category] += line_count
        payment_totals[name, category] += total_payment
        segment_sizes[segment, name] += line_count
    for key, amounts in payments.items():
        assert (line_counts[key], payment_totals[key]) == (
            len(amounts),
            pytest.approx(sum(amounts)),
        )
    assert all(
        size == segment_sizes[segment, "color"]
        for (segment, _), size in segment_sizes.items()
    )
    assert (
        not rows
        or sum(segment_sizes[segment, "color"] > 0 for segment in range(5)) >= 3
    )


@pytest.mark.parametrize("extracts", ["sample_dir", "rough_dir"])
def test_client_segments_have_low_within_cluster_variance(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    clients = sql_rows(f"{sql.CLIENT_PURCHASE_PROFILE} ORDER BY cliente", data_dir)
    measures = [
        [max(client[name], 0) for name in CLIENT_MEASURES] for client in clients
    ]
    points = brute_force.standardize(np.log1p(measures))
    rows = sorted(sales.client_segments(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (client["cliente"], client["line_count"]) for client in clients
    ]
    assert (
        brute_force.unexplained_variance_ratio(points, [row.segment for row in rows])
        <= 0.4
    )
