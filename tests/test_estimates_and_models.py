"""Validate approximate aggregates against exact results, and models against holdout days and simple baselines."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import product
from statistics import mean

import pytest
from pyspark.sql import functions as F

from evenbooks.analytics import estimates
from evenbooks.models.break_risk import train_and_score_holdout
from evenbooks.models.learning import signed_log_bucket
from evenbooks.models.partner_search import best_scored, counted_examples
from evenbooks.models.partners import (
    score_candidate_classes,
    generate_partner_candidates,
    train_and_suggest_holdout,
    suggest_partners,
    train_partner_model,
)
from evenbooks.models.volumes import forecast_volumes, score_daily_drift
from evenbooks.operators.skew import HOT_KEY_ROWS_SETTING
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.session import create_local_df
from evenbooks.sources.scratch import materialize
from evenbooks.sources.store import DatePartitionedTable
from tests.support.brute_force import time_gap_seconds, groups
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.effort import effort
from tests.support.records import DAY, original, posting, make_staging_tables


def on(query, *tables):
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, name) for name in tables]
    )


@pytest.fixture
def result(query_results, query, tables):
    return rows(query_results(query, tables))


@pytest.fixture
def classified(data_dirs, tables):
    return rows(run_sql(data_dirs[tables], "classify_flow_rows"))


def held_out(classified):
    max_date = max(row.reconciliation_date for row in classified)
    return [row for row in classified if (max_date - row.reconciliation_date).days < 14]


def approved(classified):
    return [
        row
        for row in classified
        if row.side == "primary"
        and row.outcome != "reversed"
        and row.amount is not None
    ]


def get_row_key(row):
    return row.reconciliation, row.reconciliation_date, row.id, row.amount, row.rn


@on("approx_distinct_payers", "medium", "tangled")
def test_distinct_payers(result, classified):
    accounts = {}
    for row in classified:
        if row.side == "primary" and row.origin_account:
            for period in (
                str(row.reconciliation_date),
                f"{row.reconciliation_date:%Y-%m}",
                "ALL",
            ):
                accounts.setdefault((row.reconciliation, period), []).append(
                    row.origin_account
                )
    assert sorted(row[:2] for row in result) == sorted(accounts)
    for row in result:
        assert row.total == len(accounts[row[:2]])
        assert row.payers == pytest.approx(len(set(accounts[row[:2]])), rel=0.05, abs=2)


@on("approx_posting_delays", "medium", "tangled")
def test_posting_delays(result, data_dirs, tables):
    delays = {}
    for pair in rows(
        run_sql(
            data_dirs[tables],
            "matched_pairs",
            "FROM {} WHERE delay_seconds IS NOT NULL",
        )
    ):
        for period in (f"{pair.reconciliation_date:%Y-%m}", "ALL"):
            delays.setdefault((pair.reconciliation, period), []).append(
                pair.delay_seconds
            )
    assert sorted(row[:2] for row in result) == sorted(delays)
    for row in result:
        exact = sorted(delays[row[:2]])
        assert (row.pairs, row.max_delay) == (len(exact), exact[-1])
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * row.pairs)
            max_rank = math.ceil((quantile + 0.005) * row.pairs) + 1
            assert (
                exact[max(min_rank, 1) - 1]
                <= estimate
                <= exact[min(max_rank, row.pairs) - 1]
            )


@on("approx_key_overlap", "medium", "tangled")
def test_key_overlap(result, classified):
    keyed_rows = [
        row
        for row in classified
        if row.side != "reversal" and None not in (row.id, row.amount)
    ]
    by_flow_date = groups(keyed_rows, lambda row: row[:2])
    assert sorted(row[:2] for row in result) == sorted(by_flow_date)
    for row in result:
        primary_keys, counterpart_keys = (
            [r[3:5] for r in by_flow_date[row[:2]] if r.side == side]
            for side in ("primary", "counterpart")
        )
        assert row[2:4] == (len(primary_keys), len(counterpart_keys))
        exact = (
            len(set(primary_keys)),
            len(set(counterpart_keys)),
            len(set(primary_keys) & set(counterpart_keys)),
        )
        assert row[4:] == pytest.approx(
            exact, abs=max(2, 0.05 * len({*primary_keys, *counterpart_keys}))
        )


def assert_heavy_payers(result, counts):
    monthly_totals = Counter()
    for (month, _), count in counts.items():
        monthly_totals[month] += count
    assert {
        key for key, count in counts.items() if count >= 0.005 * monthly_totals[key[0]]
    } <= {row[:2] for row in result}
    for row in result:
        assert row.month_rows == monthly_totals[row.month]
        assert counts[row[:2]] >= 0.004 * row.month_rows
        assert row.estimated_rows == pytest.approx(
            counts[row[:2]], abs=0.001 * row.month_rows
        )


@on("approx_heavy_payers", "medium", "tangled")
def test_heavy_payers(result, data_dirs, tables):
    with_payer_sql = "FROM {} WHERE source = 'EBRA' AND origin_account <> ''"
    clearing_rows = rows(
        run_sql(data_dirs[tables], "normalize_clearing", with_payer_sql)
    )
    assert_heavy_payers(
        result,
        Counter(
            (f"{row.reconciliation_date:%Y-%m}", row.origin_account)
            for row in clearing_rows
        ),
    )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    num_rows = 200_000
    row_number = F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    account = F.expr(
        "string(CASE WHEN n % 3 = 0 THEN -1 WHEN n % 120 = 1 THEN -2 WHEN n % 300 = 2 THEN -3 ELSE n END)"
    )
    staging = {
        name: df.withColumn("n", row_number)
        for name, df in make_staging_tables(spark, original(), posting()).items()
    }
    staging["ebra_raw"] = staging["ebra_raw"].withColumns(
        {"trace_id": F.expr("string(n)"), "origin_account": account}
    )
    staging["sctef_raw"] = staging["sctef_raw"].withColumn(
        "rrn", F.expr(f"string(n + {num_rows // 4})")
    )
    counts = Counter(
        ("2025-10", row.origin_account)
        for row in rows(staging["ebra_raw"].select("origin_account"))
    )
    assert_heavy_payers(
        rows(estimates.find_heavy_hitter_payers(staging["ebra_raw"].repartition(3))),
        counts,
    )
    ((*_, primary_count, counterpart_count, overlap_count),) = rows(
        estimates.estimate_key_overlap(Reconciliation(staging))
    )
    assert (primary_count, counterpart_count, overlap_count) == pytest.approx(
        (num_rows, num_rows, 0.75 * num_rows), rel=0.05
    )
    sketches = DatePartitionedTable(
        spark, str(tmp_path), estimates.PAYER_SKETCH_SCHEMA, totals=True
    )
    estimates.write_payer_sketches(Reconciliation(staging), sketches)
    assert len(rows(sketches.read())[0].sketch) < 20_000
    period_estimates = rows(estimates.estimate_distinct_payers(sketches.read()))
    assert [row.payers for row in period_estimates] == pytest.approx(
        [len(counts)] * 3, rel=0.05
    )


@on("break_risk_model", "medium")
def test_break_risk_meets_auc_and_calibration_thresholds_on_holdout(result, classified):
    examples = [
        (*get_row_key(row), row.outcome == "break")
        for row in approved(held_out(classified))
        if row.id is not None
    ]
    assert_same_rows([row[:-1] for row in result], examples)
    assert all(0 <= row.risk <= 1 for row in result)
    negative_scores = sorted(row.risk for row in result if not row.is_break)
    positive_ranks = (
        (
            bisect_left(negative_scores, row.risk)
            + bisect_right(negative_scores, row.risk)
        )
        / 2
        for row in result
        if row.is_break
    )
    assert mean(positive_ranks) / len(negative_scores) >= 0.62
    assert mean(row.risk for row in result) == pytest.approx(
        mean(row.is_break for row in result), abs=0.04
    )


@on("learned_match_suggestions", "medium")
def test_suggestion_accuracy_is_comparable_to_nearest_posting_baseline(
    result, classified
):
    holdout = held_out(classified)
    transactions = [row for row in approved(holdout) if row.id]
    assert_same_rows(
        [row[:-2] for row in result],
        [(*get_row_key(row), row.outcome) for row in transactions],
    )
    postings = groups(
        [row for row in holdout if row.side == "counterpart"],
        lambda row: (*row[:2], row.amount),
    )

    def get_nearest_id(row):
        def distance(candidate):
            return (
                time_gap_seconds(row, candidate)
                if row.event_time and candidate.event_time
                else math.inf
            ), candidate.id or ""

        return min(postings[(*row[:2], row.amount)], key=distance).id

    matches, breaks = (
        [row for row in result if row.outcome == outcome]
        for outcome in ("matched", "break")
    )
    baseline = mean(
        get_nearest_id(row) == row.id
        for row in transactions
        if row.outcome == "matched"
    )
    assert mean(row.suggested_id == row.id for row in matches) >= baseline - 0.02
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        mean(row.score for row in matches)
        > 0.9
        > 0.5
        > mean(row.score for row in breaks)
    )


@on("learned_match_suggestions", "tangled")
def test_suggestion_exists_iff_posting_with_same_amount_exists(result, classified):
    postings = groups(
        [row for row in classified if row.side == "counterpart"],
        lambda row: (*row[:2], row.amount),
    )
    for row in result:
        candidate_ids = {candidate.id for candidate in postings[(*row[:2], row.amount)]}
        assert (row.score > 0) == bool(candidate_ids)
        assert row.suggested_id in (candidate_ids or {None})


def test_suggestion_score_matches_exhaustive_search(spark, tmp_path):
    rng, input_rows = random.Random(0), []
    for n in range(600):
        key = (
            "INCOMING EFT",
            DAY + timedelta(n % 3),
            str(n),
            rng.choice([5, 7]),
            1,
            "matched",
        )
        payer = rng.choice(["a", "a", "b", "c", None])
        event_second = rng.randrange(20_000)
        input_rows.append(
            (*key, "primary", payer, rng.choice([event_second] * 9 + [None]))
        )
        posted_second = rng.choice([event_second + rng.randrange(70, 120)] * 9 + [None])
        input_rows.append(
            (*key, "counterpart", rng.choice([payer, payer, "b", None]), posted_second)
        )
    schema = "reconciliation string, reconciliation_date date, id string, amount bigint, rn bigint, outcome string"
    records_df = create_local_df(
        spark, input_rows, f"{schema}, side string, payer string, second bigint"
    )
    candidates_df = materialize(generate_partner_candidates(records_df))
    model_path = str(tmp_path / "model")
    train_partner_model(candidates_df, model_path)
    join_keys = ["reconciliation", "reconciliation_date", "amount"]
    postings_df = records_df.filter("side = 'counterpart'").selectExpr(
        *join_keys, "struct(id, payer, second) AS candidate"
    )
    all_pairs_df = records_df.filter("side = 'primary'").join(postings_df, join_keys)

    def get_min_delay_per_class(pairs_df):
        delay = F.expr("candidate.second - second")
        by_class = pairs_df.filter("candidate IS NOT NULL").groupBy(
            "id", signed_log_bucket(delay), F.expr("payer = candidate.payer")
        )
        return by_class.agg(F.min(F.abs(delay)))

    assert_same_rows(
        get_min_delay_per_class(candidates_df), get_min_delay_per_class(all_pairs_df)
    )
    assert_same_rows(
        *(
            suggest_partners(pairs_df, model_path).select("id", "score")
            for pairs_df in (candidates_df, all_pairs_df)
        )
    )


def make_mixed_records(spark):
    """Build records for two flows and two amounts, including ties and null IDs, payers and times."""
    return materialize(
        spark.range(3000).selectExpr(
            "IF(id % 8 < 6, 'INCOMING EFT', 'OUTGOING EFT') AS reconciliation",
            f"date '{DAY}' AS reconciliation_date",
            "IF(id % 50 = 1, NULL, string(id DIV 2)) AS id",
            "id DIV 8 % 2 AS amount",
            "1L AS rn",
            "IF(id DIV 2 % 7 = 0, 'break', 'matched') AS outcome",
            "IF(id % 2 = 0, 'primary', 'counterpart') AS side",
            "nullif(string(pmod(hash(id DIV 3), 4)), '0') AS payer",
            "IF(id % 97 = 0, NULL, pmod(hash(id DIV 2), 200) * 60L + id % 2 * (id % 3) * 30) AS second",
        )
    )


def test_hot_key_handling_yields_same_candidates_as_single_task(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("evenbooks.models.partner_search.CHUNK_ROWS", 100)
    monkeypatch.setattr("evenbooks.models.partner_search.tasks_for", lambda *_: 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    records_df = make_mixed_records(spark)
    single_task_rows = rows(
        generate_partner_candidates(records_df)
        .select("*", "candidate.*")
        .drop("candidate")
    )
    configure(HOT_KEY_ROWS_SETTING, 4)
    monkeypatch.setattr("evenbooks.operators.skew.HOT_TASK_SHARE", 0.001)
    assert_same_rows(
        generate_partner_candidates(records_df)
        .select("*", "candidate.*")
        .drop("candidate"),
        single_task_rows,
    )


def test_early_candidate_aggregation_and_scoring_preserve_examples_and_suggestions(
    spark, tmp_path
):
    records_df = make_mixed_records(spark)
    model_path = str(tmp_path / "model")
    candidates_df = generate_partner_candidates(records_df)
    counts_df = generate_partner_candidates(records_df, counted_examples)
    group_cols = [
        F.expr("payer = candidate.payer"),
        F.expr("outcome = 'matched' AND id <=> candidate.id"),
        "reconciliation",
    ]
    group_cols += [
        signed_log_bucket(F.expr("candidate.second - second")),
        F.isnull("candidate"),
    ]
    assert_same_rows(
        counts_df.groupBy(group_cols).sum("copies"),
        candidates_df.groupBy(group_cols).count(),
    )
    train_partner_model(counts_df, model_path)
    select_best = partial(
        best_scored,
        score_candidate_classes(spark, ["INCOMING EFT", "OUTGOING EFT"], model_path),
    )
    assert_same_rows(
        suggest_partners(
            generate_partner_candidates(records_df, select_best), model_path
        ),
        suggest_partners(candidates_df, model_path),
    )


def test_suggestions_for_frequent_amount_write_about_one_row_per_record(
    spark, tmp_path
):
    records = []
    for day, n in product([DAY, DAY + timedelta(20)], range(1, 501)):
        hour, minute = divmod(2 * n, 60)
        records.append(
            original(n, 5000, day, txn_timestamp=f"{day:%Y%m%d}{hour:02}{minute:02}")
        )
        records.append(
            posting(n, 5000, day, purge_date=f"{day:%d/%m/%Y} {hour:02}:{minute:02}:05")
        )
    with effort(spark) as metrics:
        result = rows(
            train_and_suggest_holdout(
                Reconciliation(make_staging_tables(spark, *records)),
                str(tmp_path / "model"),
            )
        )
    assert len(result) == 500 and all(row.suggested_id == row.id for row in result)
    assert metrics.written < 1.1 * len(records)


def make_daily_pairs(num_days, holdout_id_fn=lambda n: n):
    """Yield each transaction, its posting 100 seconds later, and an earlier unrelated posting of the same amount."""
    for offset, n in product(range(num_days), range(1, 6)):
        day = DAY + timedelta(offset)
        posting_id = n if offset < num_days - 14 else holdout_id_fn(n)
        yield original(n, n, day)
        yield posting(posting_id, n, day, purge_date=f"{day:%d/%m/%Y} 14:31:40")
        yield posting(50 + n, n, day)


def test_suggests_second_nearest_true_match_without_holdout_id_leakage(spark, tmp_path):
    def get_suggestions(model_name, holdout_id_fn):
        reconciliation = Reconciliation(
            make_staging_tables(spark, *make_daily_pairs(24, holdout_id_fn))
        )
        return sorted(
            rows(train_and_suggest_holdout(reconciliation, str(tmp_path / model_name)))
        )

    baseline = get_suggestions("plain", lambda n: n)
    renumbered = get_suggestions("renumbered", lambda n: n + 100)
    assert len(baseline) == 70 and all(row.suggested_id == row.id for row in baseline)
    assert {row.outcome for row in renumbered} == {"break"}
    assert [int(row.suggested_id) for row in renumbered] == [
        int(row.id) + 100 for row in baseline
    ]
    assert [row.score for row in renumbered] == pytest.approx(
        [row.score for row in baseline]
    )


def test_holdout_labels_do_not_leak_into_risk_scores(spark, tmp_path):
    def get_risk_scores(model_name, holdout_id_fn):
        reconciliation = Reconciliation(
            make_staging_tables(spark, *make_daily_pairs(24, holdout_id_fn))
        )
        return sorted(
            rows(train_and_score_holdout(reconciliation, str(tmp_path / model_name)))
        )

    matched = get_risk_scores("matching", lambda n: n)
    unmatched = get_risk_scores("broken", lambda n: n + 100)
    assert [{row.is_break for row in result} for result in (matched, unmatched)] == [
        {False},
        {True},
    ]
    assert [row.risk for row in unmatched] == pytest.approx(
        [row.risk for row in matched]
    )


@on("daily_volume_forecast", "medium")
def test_forecast_outperforms_mean_baseline(result, classified):
    primary_rows = [row for row in classified if row.side == "primary"]
    volumes = Counter(row[:2] for row in primary_rows)
    holdout_start = min(row.reconciliation_date for row in result)
    training_days = (
        holdout_start - min(row.reconciliation_date for row in primary_rows)
    ).days
    training_totals = Counter(
        row.reconciliation
        for row in primary_rows
        if row.reconciliation_date < holdout_start
    )
    assert len({row[:2] for row in result}) == len(result) == 4 * 14
    assert all(row.actual == volumes[row[:2]] and row.forecast >= 0 for row in result)
    baseline_error = sum(
        abs(row.actual - training_totals[row.reconciliation] / training_days)
        for row in result
    )
    assert sum(abs(row.actual - row.forecast) for row in result) <= 0.8 * baseline_error


def test_holdout_volumes_do_not_leak_into_forecast(spark):
    history = [
        original(n, day=DAY + timedelta(day))
        for day in range(42)
        for n in range(1 + day % 7)
    ]
    holdout_spike = [original(n, day=DAY + timedelta(30)) for n in range(50)]
    forecasts = (
        forecast_volumes(Reconciliation(make_staging_tables(spark, *history, *extra)))
        for extra in ([], holdout_spike)
    )
    assert_same_rows(*(forecast.drop("actual") for forecast in forecasts))


def test_detects_only_injected_anomalies(spark):
    rng = random.Random(0)
    injected = {
        5: ("bank", {"origin_bank": "0666"}),
        12: ("code", {"response_code": "091"}),
        20: ("amount", {"amount": 7}),
    }
    records = []
    for offset in range(40):
        day = DAY + timedelta(offset)
        for n in range(rng.randrange(150, 300)):
            base_fields = {
                "origin_bank": rng.choice(["0012", "0013", "0014"]),
                "amount": int(rng.lognormvariate(10, 1)),
            }
            base_fields["txn_timestamp"] = f"{day:%Y%m%d}{rng.randrange(8, 20):02}00"
            records.append(
                original(
                    n,
                    day=day,
                    **base_fields
                    | (injected[offset][1] if offset in injected and n < 60 else {}),
                )
            )
    scores = rows(score_daily_drift(make_staging_tables(spark, *records)))
    assert len(scores) == 40
    detected = {
        (row.reconciliation_date - DAY).days: row.aspect
        for row in scores
        if row.is_anomaly
    }
    assert detected == {offset: aspect for offset, (aspect, _) in injected.items()}


@on("feed_anomaly_scores", "tangled")
def test_every_table_and_date_has_anomaly_score(result, data_dirs, tables):
    daily_counts_sql = (
        "SELECT table_name, reconciliation_date, count(*) FROM {} GROUP BY ALL"
    )
    assert_same_rows(
        [row[:3] for row in result],
        run_sql(data_dirs[tables], "given_transactions", daily_counts_sql),
    )
    assert all(0 <= row.score < math.inf for row in result)
