import datetime as dt

from edgetally.operators.owners import (
    contested_domains, domain_totals, join_totals_with_owners, resolve_owners, silent_spans, with_owner,
)

T0 = dt.datetime(2025, 1, 1)


def owners_df(spark):
    # Made-up owner configuration: a repeated domain with a tie on updated_at,
    # a padded upper-case domain, a null domain and an empty user id.
    rows = [
        (1, "u1", "a.test", T0),
        (2, "u2", "a.test", T0 + dt.timedelta(days=1)),
        (3, "u3", "a.test", T0 + dt.timedelta(days=1)),
        (4, "u4", " B.Test ", T0),
        (5, "u5", None, T0),
        (6, "", "c.test", T0),
        (7, "u7", "d.test", None),
    ]
    return spark.createDataFrame(rows, "config_id bigint, user_id string, domain string, updated_at timestamp")


def test_resolution_rule(spark):
    got = {r["domain_key"]: r["user_id"] for r in resolve_owners(owners_df(spark)).collect()}
    assert got == {"a.test": "u3", "b.test": "u4", "d.test": "u7"}


def test_with_owner_matches_case_insensitively(spark):
    rows = spark.createDataFrame([("A.TEST", 1), ("b.test", 2), ("c.test", 3), ("zz", 4)], "domain string, traffic bigint")
    got = {r["domain"]: r["user_id"] for r in with_owner(rows, owners_df(spark)).collect()}
    assert got == {"A.TEST": "u3", "b.test": "u4", "c.test": None, "zz": None}


def test_contested_domains_name_the_billed_user_and_ties(spark):
    # Made-up claims: two users with no time at all, and one user who claims a domain twice.
    more = [(8, "u8", "D.test", None), (9, "u4", "b.test", T0), (10, "u1", "e.test", T0), (11, "u2", "e.test ", None)]
    claims = owners_df(spark)
    claims = claims.union(spark.createDataFrame(more, claims.schema))
    rows = spark.createDataFrame([("A.test", 5), ("a.test", 2), ("a.test ", 9), ("b.test", 1)], "domain string, traffic bigint")
    got = sorted(tuple(r) for r in contested_domains(rows, claims).collect())
    assert got == [("a.test", "u3", 3, True, 7), ("d.test", "u8", 2, True, 0), ("e.test", "u1", 2, False, 0)]


def test_silent_spans_at_both_ends_and_between(spark):
    heard = spark.createDataFrame([("a.test", 2), ("a.test", 3), ("a.test", 6), ("zz", 1), *[("b.test", m) for m in range(1, 8)]],
                                  "domain string, minute bigint")
    got = [tuple(r) for r in silent_spans(heard, owners_df(spark), 1, 7).collect()]
    minute = "1970-01-01 00:0{}".format
    assert sorted(r for r in got if r[0] < "c") == [
        ("a.test", minute(1), minute(1), 1), ("a.test", minute(4), minute(5), 2), ("a.test", minute(7), minute(7), 1)]
    assert sorted(r for r in got if r[0] > "c") == [(d, minute(1), minute(7), 7) for d in ("c.test", "d.test")]


def totals(spark):
    rows = spark.createDataFrame([("a.test", 5), ("a.test", 1), ("c.test", 2), ("x.test", 9)],
                                 "domain string, traffic bigint")
    return domain_totals(rows)


def test_joins_mark_missing_rows_only(spark):
    owners = owners_df(spark)
    inner = join_totals_with_owners(totals(spark), owners, "inner").collect()
    assert sorted(r["config_id"] for r in inner) == [1, 2, 3, 6]
    left = join_totals_with_owners(totals(spark), owners, "left").collect()
    x = [r for r in left if r["domain"] == "x.test"]
    assert len(left) == 5 and x[0]["user_id"] == "-" and x[0]["config_id"] is None
    assert [r["user_id"] for r in left if r["domain"] == "c.test"] == [""]
    right = join_totals_with_owners(totals(spark), owners, "right").collect()
    assert sorted(r["config_id"] for r in right) == [1, 2, 3, 4, 5, 6, 7]
    assert [r["traffic"] for r in right if r["config_id"] == 5] == [None]
    full = join_totals_with_owners(totals(spark), owners, "full").collect()
    assert len(full) == 4 + 1 + 3
    assert sum(r["traffic"] for r in {r["domain"]: r for r in full if r["traffic"] is not None}.values()) == 17
