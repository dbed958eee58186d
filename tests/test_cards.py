"""Test the card invoice and merchant jobs."""

from datetime import date, datetime, timedelta
from random import Random

from tallylake.plans import cards, merchants
from tallylake.plans.silver import clean_invoices
from tallylake.queries.cards_sql import MERCHANT_STATS
from tallylake.sources.inputs import SCHEMAS, read_input
from tallylake.storage.lake import Lake
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.support import make_df

START_DATE = date(2024, 1, 1)


def invoices(spark, charges: list[tuple]):
    """Build one account's bronze rows from (days after ``START_DATE``, title, amount), each due on its charge date."""
    rows = [
        (
            1,
            START_DATE + timedelta(days),
            title,
            amount,
            f"Fatura_{START_DATE + timedelta(days)}.csv",
            datetime(2025, 1, 1),
        )
        for days, title, amount in charges
    ]
    return make_df(spark, SCHEMAS["invoice_rows"], rows)


def test_refund_matching_equals_sequential_reference(spark):
    rng = Random(9)
    charges = {
        (rng.randrange(0, 400, 5), f"Shop {n % 12}", rng.choice([9.0, -9.0]))
        for n in range(240)
    }
    unmatched_purchases = {
        (day, merchant) for day, merchant, amount in charges if amount > 0
    }
    expected = []
    for refund_day, merchant in sorted(
        (day, merchant) for day, merchant, amount in charges if amount < 0
    ):
        matched_day = max(
            (
                day
                for day, name in unmatched_purchases
                if name == merchant and 0 <= refund_day - day <= 60
            ),
            default=None,
        )
        unmatched_purchases.discard((matched_day, merchant))
        expected.append(
            (
                1,
                merchant,
                900,
                START_DATE + timedelta(refund_day),
                None if matched_day is None else START_DATE + timedelta(matched_day),
            )
        )
    assert_same_rows(cards.match_refunds(invoices(spark, list(charges))), expected)


def test_groups_installments_into_plan_and_schedules_remaining_payments(spark):
    charges = [
        (9, "TV - 1/6", 10.0),
        (69, "TV - 3/6", 10.5),
        (69, "TV - 7/6", 10.0),
        (100, "Bread", 1.0),
    ]
    invoices_df = clean_invoices(invoices(spark, charges))
    assert_same_rows(
        cards.installment_plans(invoices_df),
        [(1, "TV", 6, START_DATE, 3, 1, 2050, 3150)],
    )
    # The April invoice already exists, so the fourth installment is excluded from the schedule.
    assert_same_rows(
        cards.installment_schedule(invoices_df),
        [(1, date(2024, month, 1), 1, 1050) for month in (5, 6)],
    )


def test_skipped_month_ends_subscription(spark):
    purchases_df = cards.purchases(
        invoices(spark, [(day, "Music", 5.0) for day in (-10, 5, 6, 40, 100, 130)])
    )
    assert_same_rows(
        cards.recurring_charges(purchases_df),
        [(1, "Music", 500, date(2023, 12, 22), date(2024, 2, 10), 3, 4)],
    )


def test_flags_purchase_only_when_strictly_above_threshold_with_enough_history(spark):
    history = [(day, "Bread", 1.0) for day in range(10)]
    invoices_df = invoices(
        spark,
        [
            *history,
            (90, "At the limit", 5.0),
            (90, "Above it", 5.01),
            (93, "Too late", 900.0),
        ],
    )
    assert_same_rows(
        cards.flag_unusual_purchases(invoices_df),
        [(1, START_DATE + timedelta(90), "Above it", 501, 10, 1000)],
    )


def test_clusters_misspellings_transitively_without_merging_short_names(spark):
    titles = ["Padaria Sol"] * 2 + ["PADARIA SAL - 1/2", "Padaria Sa", "Uber", "Ubor"]
    expected = [
        (f"padaria {suffix}", count, "padaria sol", 3)
        for suffix, count in (("sol", 2), ("sal", 1), ("sa", 1))
    ]
    expected += [(name, 1, name, 1) for name in ("uber", "ubor")]
    assert_same_rows(
        merchants.cluster_merchant_names(
            invoices(spark, [(0, title, 1.0) for title in titles])
        ),
        expected,
    )


def test_directory_update_preserves_ids_without_double_counting_purchases(
    either, awkward_dir
):
    lake = Lake.fresh(either)
    invoices_df = read_input(either, awkward_dir, "invoice_rows")
    initial_df = merchants.update_directory(
        lake, invoices_df.filter("title > 'Padaria' AND amount < 20"), "first"
    ).read()
    initial_ids = dict(initial_df.select("merchant", "merchant_id").collect())
    final_df = merchants.update_directory(lake, invoices_df, "second").read()
    final_ids = dict(final_df.select("merchant", "merchant_id").collect())

    assert initial_ids and initial_ids.items() < final_ids.items()
    assert len(set(final_ids.values()) - {None}) == len(final_ids)
    assert_matches_sql(
        final_df.drop("merchant_id"), connect(awkward_dir), MERCHANT_STATS
    )
