"""Listing and download-log jobs against their reference SQL and a direct count."""

import duckdb
import pytest

from tideline.plans import benchmark, listing
from tideline.session import table_path
from tests.oracle import check_against_sql

KEYS = {
    "current_securities": ["ticker"],
    "sector_label_shares": ["sector", "year"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    tables = request.getfixturevalue(which)
    check_against_sql(getattr(listing, name)(spark, tables), tables, name, KEYS[name])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_excess_returns_match_reference_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    df = benchmark.excess_weekly_returns(spark, tables)
    check_against_sql(df, tables, "excess_weekly_returns", ["ticker", "year", "week_number"])


def test_download_coverage_counts_every_delivered_row(spark, odd):
    got = listing.download_coverage(spark, odd).toPandas()
    bars = table_path(odd, "price_bars")
    batches = table_path(odd, "download_batches")
    want = duckdb.sql(
        f"""SELECT b.batch_id, count(p.bar_id) AS n, count(DISTINCT upper(trim(p.ticker))) AS t
            FROM read_parquet('{batches}') b LEFT JOIN read_parquet('{bars}') p USING (batch_id)
            GROUP BY b.batch_id"""
    ).df()
    merged = got.merge(want, on="batch_id")
    assert len(merged) == len(got) == len(want)
    assert (merged.n_rows == merged.n).all()
    assert (merged.n_delivered <= merged.t).all()
    assert (merged.n_delivered + merged.missing_tickers.map(len) == merged.n_requested).all()
