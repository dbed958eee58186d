"""Tests comparing sketches with exact counts and models with holdout data or synthetic ground truth."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.models import anomalies, categories, forecast, segments
from tallylake.models.counterparties import resolve_counterparties
from tallylake.plans import sketches
from tallylake.plans.silver import clean_invoices, clean_statements
from tallylake.queries.tables import (
    card_purchases,
    get_cleaned_invoices,
    get_cleaned_statements,
)
from tallylake.sources.inputs import SCHEMAS, read_input
from tallylake.storage.lake import Lake
from tests.compare import assert_same_rows
from tests.support import make_df

TEST_FROM = datetime(2024, 10, 1)
DECEMBER = date(2024, 12, 1)
LANDED = datetime(2025, 1, 1)


def test_low_cardinality_distinct_counts_are_exact(spark, awkward_dir):
    statements_df = get_cleaned_statements(spark, awkward_dir)
    rows_by_period = defaultdict(list)
    for row in statements_df.filter("data IS NOT NULL").collect():
        for period in (f"{row.data:%Y-%m}", f"{row.data:%Y}", "all"):
            rows_by_period[period].append(
                (row.entidade or None, row.account_id, row.identificador)
            )
    expected = [
        (period, *(len(set(values) - {None}) for values in zip(*rows)))
        for period, rows in rows_by_period.items()
    ]
    assert_same_rows(
        sketches.estimate_distinct_by_period(
            sketches.build_monthly_sketches(statements_df)
        ),
        expected,
    )


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    statements_df = spark.range(300_000).selectExpr(
        "add_months(date '2024-01-01', int(id % 3)) AS data",
        "'' AS entidade",
        "id div 4 AS account_id",
        "string(id) AS identificador",
    )
    estimates_df = sketches.estimate_distinct_by_period(
        sketches.build_monthly_sketches(statements_df)
    )
    assert estimates_df.filter("period = 'all'").first()[1:] == pytest.approx(
        (0, 75_000, 300_000), rel=0.03
    )
    assert_same_rows(
        sketches.estimate_distinct_by_period(
            sketches.build_monthly_sketches(statements_df.union(statements_df))
        ),
        estimates_df,
    )


def test_quantile_rank_error_is_within_tolerance(spark):
    rng = Random(13)
    amounts = {
        date(2024, 1, 1): [int(rng.lognormvariate(8, 2)) for _ in range(60_000)],
        DECEMBER: [7, 7, 900],
    }
    purchases_df = make_df(
        spark,
        "date date, cents bigint",
        [(day, cents) for day in amounts for cents in amounts[day]],
    )
    result = sketches.estimate_amount_quantiles(purchases_df.repartition(4)).collect()
    assert len(result) == 6
    for month, percentile, count, cents in result:
        sorted_cents = sorted(amounts[month])
        tolerance = 0.005 * count + 1
        assert count == len(sorted_cents) and cents in sorted_cents
        assert (
            bisect_left(sorted_cents, cents) + 1 - tolerance
            <= count * percentile / 100
            <= bisect_right(sorted_cents, cents) + tolerance
        )


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    values = [1] * 6000 + [2] * 100 + [3] * 99 + list(range(10, 13_811)) + [None] * 500
    Random(14).shuffle(values)
    df = make_df(spark, "value bigint", [(value,) for value in values]).repartition(5)
    assert_same_rows(
        sketches.find_heavy_hitters(df, "value"), [(1, 6000, 20_000), (2, 100, 20_000)]
    )


def test_classifier_beats_majority_baseline_without_label_leakage(
    spark, lake, sample_dir
):
    labels_df, invoices_df = (
        read_input(spark, sample_dir, name)
        for name in ("merchant_labels", "invoice_rows")
    )
    predictions_df = categories.categorize(lake, labels_df, invoices_df, TEST_FROM)
    metrics = lake.read(categories.ACCURACY_TABLE).first()
    assert (
        metrics.test_labels > 100 and metrics.accuracy > metrics.baseline_accuracy + 0.3
    )
    assert predictions_df.filter("(confidence BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()

    masked_category = F.when(
        F.col("labeled_at") < F.lit(str(TEST_FROM)), F.col("category")
    ).otherwise("spoiled")
    rerun_df = categories.categorize(
        Lake.fresh(spark),
        labels_df.withColumn("category", masked_category),
        invoices_df,
        TEST_FROM,
    )
    assert_same_rows(rerun_df, predictions_df)


def test_classifier_beats_majority_baseline_on_unseen_merchants(spark, lake, full_dir):
    labels_df, invoices_df = (
        read_input(spark, full_dir, name)
        for name in ("merchant_labels", "invoice_rows")
    )
    predictions = dict(
        categories.categorize(lake, labels_df, invoices_df, TEST_FROM)
        .drop("confidence")
        .collect()
    )
    train_set, test_set = [], []
    for row in labels_df.distinct().dropna().collect():
        example = row.merchant.split(" - ")[0].strip(" ").lower(), row.category
        (train_set if row.labeled_at < TEST_FROM else test_set).append(example)
    train_labels, ((majority_class, _),) = dict(train_set), Counter(
        category for _, category in train_set
    ).most_common(1)
    unseen = [
        (merchant, category)
        for merchant, category in test_set
        if merchant not in train_labels
    ]
    gain = sum(
        (predictions.get(merchant) == category) - (majority_class == category)
        for merchant, category in unseen
    )
    assert len(unseen) >= 100 and gain >= 0.2 * len(unseen)


def test_classifies_unlabeled_merchant_by_name_tokens(spark):
    examples = [
        ("padaria sol", "food"),
        ("padaria lua", "food"),
        ("posto sol", "fuel"),
        ("padaria lua", "fuel"),
    ]
    model = categories.train(
        make_df(spark, "merchant string, category string", [*examples, ("bar", "food")])
    )
    predictions_df = categories.predict(
        model,
        make_df(spark, "merchant string", [("postoo mar",), ("mar padaria",), ("?",)]),
    )
    assert_same_rows(
        predictions_df.drop("confidence"),
        [("postoo mar", "fuel"), ("mar padaria", "food"), ("?", "food")],
    )


def test_spending_by_category_matches_python_reference(either, awkward_dir):
    category_by_merchant = {
        "padaria central": "food",
        "bar do zé": "food",
        "uber": "rides",
        "ubor": None,
    }
    purchases_df = card_purchases(either, awkward_dir)
    counts = Counter()
    sums = Counter()
    for account, day, title, cents in purchases_df.collect():
        category = (
            category_by_merchant.get(title.split(" - ")[0].strip(" ").lower())
            or categories.UNCATEGORIZED
        )
        counts[account, day.replace(day=1), category] += 1
        sums[account, day.replace(day=1), category] += cents
    lookup_df = make_df(
        either, "merchant string, category string", list(category_by_merchant.items())
    )
    assert_same_rows(
        categories.spending_by_category(purchases_df, lookup_df),
        [(*key, counts[key], sums[key]) for key in counts],
    )


def test_forecast_beats_last_month_baseline_without_data_leakage(
    spark, lake, sample_dir
):
    statements_df = get_cleaned_statements(spark, sample_dir)
    forecasts_df = forecast.publish_forecast(lake, statements_df, DECEMBER)
    metrics = lake.read(forecast.ERRORS_TABLE).first()
    assert (
        metrics.accounts >= 80
        and metrics.forecast_error < 0.95 * metrics.last_month_error
    )
    history_only_forecasts_df = forecast.forecast_outflow(
        statements_df.filter(F.col("data") < DECEMBER), DECEMBER
    )
    assert_same_rows(
        history_only_forecasts_df.drop("actual_cents"),
        forecasts_df.drop("actual_cents"),
    )


def test_forecast_matches_constant_outflow(spark):
    rows = [(1, date(2024, month, 9), -5.0) for month in (3, 8, 8, 3)] + [
        (1, DECEMBER, -1.0),
        (1, None, -7.0),
    ]
    rows += [
        (2, date(1100, 1, 1), -2.0),
        (2, DECEMBER, 9.0),
        (3, DECEMBER, -4.0),
        (4, date(2024, 1, 1), float("nan")),
    ]
    forecasts_df = forecast.forecast_outflow(
        make_df(spark, "account_id bigint, data date, valor double", rows), DECEMBER
    )
    assert_same_rows(forecasts_df, [(1, 1000, 100, 1000), (2, 200, None, 200)])


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, lake, sample_dir
):
    accounts_df = segments.segment_accounts(lake, card_purchases(spark, sample_dir))
    _, purchase_counts, mean_cents, installment_share, labels = np.array(
        accounts_df.collect()
    ).T
    features = np.column_stack(
        [np.log(purchase_counts), np.log(mean_cents), installment_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), labels.astype(int) - 1
    ]

    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (features**2).sum()
    assert_same_rows(
        segments.Segmentation.load(lake).assign(accounts_df.drop("segment")),
        accounts_df,
    )


def test_accounts_with_identical_features_share_segment(spark, lake):
    rows = [
        (account, title, cents)
        for account in range(3)
        for title, cents in (("TV - 1/100", 10), ("TV - x", 21))
    ]
    accounts_df = segments.segment_accounts(
        lake, make_df(spark, "account_id bigint, title string, cents bigint", rows)
    )
    assert_same_rows(accounts_df, [(account, 2, 15.5, 0.5, 1) for account in range(3)])


def test_links_normalized_and_truncated_names_only_when_unambiguous(either):
    # Names and bank details are synthetic.
    expected_matches = {
        "Ana Lima-Souza": ("linked", 1, "exact"),
        "ZOE  DAVILA": ("linked", 2, "normalized"),
        "Carlos Eduardo Perei": ("linked", 3, "cut"),
        "Rui Melo": ("linked", 7, "exact"),
        "João Silva": ("ambiguous", None, "exact"),
        "Carlos E": ("unmatched", None, None),
        "None": ("unmatched", None, None),
    }
    names = [
        "Ana Lima-Souza",
        "Zoé d'Ávila",
        "Carlos Eduardo Pereira",
        *["João Silva"] * 2,
        "None",
        "Rui Melo",
    ]
    snapshot_rows = [
        (str(customer_id), name, "x", "NaT", LANDED)
        for customer_id, name in enumerate(names, 1)
    ]
    snapshots_df = make_df(
        either,
        SCHEMAS["customer_snapshots"],
        [*snapshot_rows, ("8", "Rui Melo", "x", "NaT", TEST_FROM)],
    )
    descriptions = [f"Pix - {name} - Banco X ag 1" for name in expected_matches] + [
        "Compra - Loja - revisto",
        "Tarifa",
        None,
    ]
    statements_df = make_df(
        either,
        "account_id bigint, descricao string",
        [(1, text) for text in descriptions],
    )
    resolved_df = resolve_counterparties(statements_df, snapshots_df).select(
        "party", "status", "cliente_id", "match"
    )
    assert_same_rows(
        resolved_df, [(name, *match) for name, match in expected_matches.items()]
    )


def test_reports_candidates_and_confidence_for_ambiguous_and_truncated_names(spark):
    # Names and bank details are synthetic.
    names = ["Rui Melonio", "Maria Antonia Prado", *["João Silva"] * 12]
    snapshot_rows = [
        (str(customer_id), name, "x", "NaT", LANDED)
        for customer_id, name in enumerate(names)
    ]
    statement_rows = [
        (1, f"Pix - {name} - ag 1")
        for name in ("Rui Melo", "Maria Antonia Prad", "JOAO SILVA")
    ]
    statements_df = make_df(
        spark, "account_id bigint, descricao string", statement_rows
    )
    resolved_df = resolve_counterparties(
        statements_df, make_df(spark, SCHEMAS["customer_snapshots"], snapshot_rows)
    )
    assert_same_rows(
        resolved_df.select(
            "status", "cliente_id", "candidates", "candidate_ids", "confidence"
        ),
        [
            ("doubtful", None, 1, "0", 8 / 11),
            ("linked", 1, 1, "1", 18 / 19),
            ("ambiguous", None, 12, "2,3,4,5,6,7,8,9,10,11", 1 / 12),
        ],
    )


def test_truncated_name_matching_has_high_recall_and_few_false_positives(
    spark, sample_dir
):
    snapshots_df = read_input(spark, sample_dir, "customer_snapshots")
    statements_df = snapshots_df.filter("length(nome) > 15").selectExpr(
        "bigint(cliente_id) AS account_id",
        "'Pix - ' || upper(left(nome, length(nome) - 2)) || ' - ag 1' AS descricao",
    )
    # Drop every fourth customer from the snapshots to simulate counterparties who are not customers.
    resolved_rows = resolve_counterparties(
        statements_df, snapshots_df.filter("bigint(cliente_id) % 4 > 0")
    ).collect()
    name_counts = Counter(row.party for row in resolved_rows)
    customers, non_customers = (
        [row for row in resolved_rows if (row.account_id % 4 > 0) == is_customer]
        for is_customer in (True, False)
    )

    def fraction_where(rows: list, predicate) -> float:
        return sum(map(predicate, rows)) / len(rows)

    # A third of the people share a name. Descriptions cannot disambiguate them, so they can only be listed as candidates.
    unique_name_rows = [row for row in customers if name_counts[row.party] == 1]
    assert (
        fraction_where(unique_name_rows, lambda row: row.cliente_id == row.account_id)
        > 0.95
    )
    assert (
        fraction_where(
            customers,
            lambda row: str(row.account_id) in (row.candidate_ids or "").split(","),
        )
        > 0.95
    )
    assert (
        fraction_where(
            customers, lambda row: row.cliente_id not in (None, row.account_id)
        )
        < 0.02
    )
    assert (
        fraction_where(
            [row for row in non_customers if name_counts[row.party] == 1],
            lambda row: row.status == "linked",
        )
        < 0.03
    )


def test_daily_anomaly_scores_use_per_account_baseline(spark, lake):
    rng = Random(15)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(80)]
    rows = [
        (
            account,
            f"{day:%d/%m/%Y}",
            -baseline * rng.uniform(0.7, 1.4),
            None,
            "Compra",
            "s.csv",
            LANDED,
        )
        for account, baseline in ((1, 20.0), (2, 2000.0))
        for day in days
    ]
    rows += [
        (account, "01/06/2024", -2000.0, None, "Compra", "s.csv", LANDED)
        for account in (1, 2)
    ]
    rows += [(1, "02/06/2024", -9000.0, None, "Pagamento de fatura", "s.csv", LANDED)]
    rows += [
        (1, "03/06/2024", float("nan"), None, None, "s.csv", LANDED),
        (1, None, -9e6, None, None, "s.csv", LANDED),
    ]
    statements_df = clean_statements(make_df(spark, SCHEMAS["statement_rows"], rows))
    scores_df = anomalies.score_accounts(
        lake, statements_df, clean_invoices(make_df(spark, SCHEMAS["invoice_rows"], []))
    )
    flagged_df = scores_df.filter("flagged").select("account_id", "day", "reason")
    assert_same_rows(flagged_df, [(1, date(2024, 6, 1), "bank_out_cents: Compra")])


def test_flags_salary_sized_transfer_but_not_salary(spark, lake):
    recurring = [
        ("05", 5000.0, "Salário - Firma"),
        ("09", 4.0, "Juros"),
        ("20", 60.0, "Pix - Ana - 1"),
    ]
    transactions = [
        (f"{day}/{month:02}/2024", amount, text)
        for month in range(1, 13)
        for day, amount, text in recurring
    ]
    transactions.append(("15/06/2024", 5000.0, "Pix - Rui - 2"))
    rows = [
        (1, day, amount, None, text, "s.csv", LANDED)
        for day, amount, text in transactions
    ]
    statements_df = clean_statements(make_df(spark, SCHEMAS["statement_rows"], rows))
    scores_df = anomalies.score_accounts(
        lake, statements_df, clean_invoices(make_df(spark, SCHEMAS["invoice_rows"], []))
    )
    flagged_df = scores_df.filter("flagged").select(
        "day", "reason", "observed", "usual"
    )
    assert_same_rows(
        flagged_df, [(date(2024, 6, 15), "bank_in_cents: Pix", 500_000, 6000)]
    )


def test_flags_injected_spending_spikes_with_few_false_positives(
    spark, lake, sample_dir
):
    invoices_df = get_cleaned_invoices(spark, sample_dir)
    spike_date = date(2024, 6, 15)
    # Inject synthetic spikes: twelve purchases in one day, each five times the account's median.
    spikes_df = (
        invoices_df.filter("valor < 0")
        .groupBy("account_id", "debitocredito")
        .agg((F.median("valor") * 5).alias("valor"))
        .withColumns(
            {
                "data": F.lit(spike_date),
                "descricao": F.explode(F.lit(list("abcdefghijkl"))),
            }
        )
    )
    augmented_df = invoices_df.unionByName(spikes_df, allowMissingColumns=True)
    scores_df = anomalies.score_accounts(
        lake, get_cleaned_statements(spark, sample_dir), augmented_df
    )
    flag_rates = dict(
        scores_df.groupBy(F.col("day") == spike_date)
        .agg(F.avg(F.col("flagged").cast("int")))
        .collect()
    )
    assert flag_rates[True] > 0.95 and flag_rates[False] < 0.02
