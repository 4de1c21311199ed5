"""Queries without stating SQL, checked against brute force, exact results or their laws."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfscope.jobs import analytics, captures, common, history as history_jobs, loads
from shelfscope.operators import dimensions, history
from tests.compare import rows_of_spark, same_rows


def test_approx_distinct_within_five_percent(spark, sf01):
    est = {(r.search_term, r.run_date): (r.estimated_products, r.listings)
           for r in analytics.approx_distinct_products(spark, sf01).collect()}
    exact = {(r.search_term, r.run_date): (r.distinct_products, r.listings)
             for r in analytics.keyword_competition(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    for k, (e, n) in est.items():
        assert abs(e - exact[k][0]) <= 0.05 * exact[k][0] and n == exact[k][1]


def test_approx_quantiles_within_rank_error(spark, sf01):
    got = analytics.approx_price_quantiles(spark, sf01).collect()
    rates = common.read(spark, sf01, "currency_rates")
    conv = loads.facts.usd_amounts(captures.silver_rows(spark, sf01), dimensions.currency_dimension(rates))
    values = defaultdict(list)
    for r in conv.where(F.col("run_timestamp").isNotNull() & F.col("product_price_usd").isNotNull()) \
            .select("search_term", F.to_date("run_timestamp").alias("d"), "product_price_usd").collect():
        values[(r.search_term, r.d)].append(r.product_price_usd)

    def exact(vals, q):
        vals = sorted(vals)
        need = q * len(vals)
        for v in vals:
            if sum(1 for x in vals if x <= v) >= need - 1e-9:
                return v
    assert {(r.search_term, r.run_date) for r in got} == set(values)
    for r in got:
        vals = values[(r.search_term, r.run_date)]
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = exact(vals, max(q - 0.01, 0)), exact(vals, min(q + 0.01, 1))
            assert est in vals and lo <= est <= hi


def test_badge_dimension(spark, sf001):
    rows = loads.badge_dimension(spark, sf001).collect()
    assert len(rows) == 16 and len({r.badge_key for r in rows}) == 16
    assert all(r.badge_key >= 0 for r in rows)
    flags = {(r.is_best_seller, r.is_amazon_choice, r.is_prime, r.climate_pledge): r.badge_combination
             for r in rows}
    assert len(flags) == 16 and flags[(False,) * 4] == "None"
    assert flags[(True, False, True, False)] == "Best Seller + Prime"
    again = {r.badge_key for r in loads.badge_dimension(spark, sf001).collect()}
    assert again == {r.badge_key for r in rows}


def test_currency_dimension(spark, sf001):
    rows = loads.currency_dimension(spark, sf001).collect()
    assert len(rows) == 15 and len({r.currency_key for r in rows}) == 15
    assert all(r.is_active for r in rows)
    assert [r.usd_conversion_rate for r in rows if r.currency_code == "UNKNOWN"] == [None]


def test_term_keys_depend_on_the_term_alone(spark, sf001):
    keys = {r.search_term: r.search_key for r in loads.surrogate_keys(spark, sf001).collect()}
    assert len(set(keys.values())) == len(keys) and all(k >= 0 for k in keys.values())
    subset = captures.silver_rows(spark, sf001).where(F.col("search_term").isin(list(keys)[:2]))
    again = {r.search_term: r.search_key for r in dimensions.term_keys(subset).collect()}
    assert all(keys[t] == k for t, k in again.items())


def test_term_load_adds_only_new_terms_once(spark, sf001):
    dep = common.deployment(spark, sf001, "term-law")
    common.seed_silver(dep, captures.silver_rows(spark, sf001))
    added = dep.load_terms().collect()
    known = common.read(spark, sf001, "known_terms").collect()
    known_terms = {r.search_term for r in known if r.search_term is not None}
    assert all(r.search_term not in known_terms and r.search_term is not None for r in added)
    assert not {r.search_key for r in added} & {r.search_key for r in known}
    assert dep.load_terms().count() == 0
    ledger = dep.ledger.appended().collect()
    assert sorted(r.total_records for r in ledger) == [0, len(added)]


def test_first_load_history_laws(spark, sf001):
    built = history_jobs.product_history_initial(spark, sf001)
    silver = captures.silver_rows(spark, sf001).where(F.col("run_timestamp").isNotNull())
    assert built.select("product_key").distinct().count() == built.count()
    assert history.consistency_report(built).count() == 0
    assert Counter(r.asin for r in history.current_versions(built).collect()) == \
        Counter({r.asin: 1 for r in silver.select("asin").distinct().collect()})


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    refreshed = loads.incremental_aggregate_refresh(spark, sf001)
    full = loads.keyword_visibility_daily(spark, sf001)
    assert same_rows(rows_of_spark(refreshed), rows_of_spark(full)) == ([], [])
