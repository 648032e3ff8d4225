"""Every job with a SQL statement of its result matches DuckDB on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from eventide.plans import ( clicks, counts
                            )


def test_approx_users_within_five_percent(spark, sf001, odd):
    from tests.oracle import duckdb_frame
    for folder in (sf001, odd):
        exact = duckdb_frame(folder, clicks.EXACT_USERS_PER_SITE_SQL)
        want = dict(zip(exact["website"], exact["users_estimate"]))
        got = {r.website: r.users_estimate
               for r in clicks.clicks_distinct_users_approx(spark, folder).collect()}
        assert set(got) == set(want)
        for site, n in want.items():
            assert abs(got[site] - n) <= 0.05 * n, (site, got[site], n)
