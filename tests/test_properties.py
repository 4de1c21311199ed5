"""Deduplication and ranking against a brute-force version on random small captures."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfscope import schemas
from shelfscope.operators import cleaning, listings, reshape

TERMS = st.sampled_from(["t", "T", " t", None])
RUNS = st.sampled_from(["2026-01-05T06-00-00Z", "2026-01-05T18-00-00Z", "bad stamp", None])
ASINS = st.sampled_from(["A", "B", "a", "A ", None])
NUMS = st.one_of(st.none(), st.integers(1, 3).map(str))
PRICES = st.sampled_from(["$1.00", "$2.00", "EUR 3.00", None])

ROW = st.fixed_dictionaries({"asin": ASINS, "search_term": TERMS, "run": RUNS, "page": NUMS,
                             "page_position": NUMS, "product_price": PRICES})


def to_rows(draws):
    out = []
    for d in draws:
        row = {c: None for c in schemas.LISTING_ROWS.fieldNames()}
        row.update(d, ingestion_date=dt.date(2026, 1, 5), date="2026-01-05")
        out.append(row)
    return out


def brute_force(clean_rows):
    """Survivor per (asin, term, run): least page, place, then columns in order, NULLs last."""
    def key(r):
        cols = [r["page"], r["page_position"]] + [r[c] for c in schemas.CLEAN_COLUMNS]
        return tuple((v is None, v if v is not None else 0) for v in cols)
    groups = {}
    for r in clean_rows:
        groups.setdefault((r["asin"], r["search_term"], r["run_timestamp"]), []).append(r)
    survivors = [min(g, key=key) for g in groups.values()]
    ranked = {}
    pages = {}
    for r in survivors:
        pages.setdefault((r["page"], r["search_term"], r["run_timestamp"]), []).append(r)
    for g in pages.values():
        g.sort(key=lambda r: (r["page_position"] is not None, r["page_position"] or 0, r["asin"]))
        for i, r in enumerate(g, start=1):
            ranked[(r["asin"], r["search_term"], r["run_timestamp"])] = i
    captures = {}
    for r in survivors:
        captures.setdefault((r["search_term"], r["run_timestamp"]), []).append(r)
    kw = {}
    for g in captures.values():
        g.sort(key=lambda r: (r["page"] is not None, r["page"] or 0,
                              r["page_position"] is not None, r["page_position"] or 0, r["asin"]))
        for i, r in enumerate(g, start=1):
            kw[(r["asin"], r["search_term"], r["run_timestamp"])] = i
    return survivors, ranked, kw


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=14))
def test_dedup_and_ranks_match_brute_force(spark, draws):
    csv = spark.createDataFrame(to_rows(draws), schemas.LISTING_ROWS)
    pages = spark.createDataFrame([], schemas.SEARCH_PAGES)
    clean = cleaning.listing_defaults(reshape.union_sources(reshape.flatten_api_pages(pages), csv))
    clean_rows = [r.asDict() for r in clean.collect()]
    survivors, ranked, kw = brute_force(clean_rows)
    silver = listings.silver_from_clean(clean)
    got = {(r.asin, r.search_term, r.run_timestamp): r for r in listings.keyword_rank(silver).collect()}
    assert len(got) == len(survivors)
    for s in survivors:
        k = (s["asin"], s["search_term"], s["run_timestamp"])
        row = got[k].asDict()
        assert {c: row[c] for c in schemas.CLEAN_COLUMNS} == s
        assert row["rank_by_keyword"] == ranked[k] and row["keyword_rank"] == kw[k]
