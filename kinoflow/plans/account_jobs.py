"""Account jobs over ``accounts`` and ``account_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinoflow.operators import accounts as acc
from kinoflow.sources import read_table


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "account_requests")


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def validate_account_requests(spark: SparkSession, base: str) -> DataFrame:
    """Registration requests with every validation error."""
    return acc.validate_registrations(_requests(spark, base))


def account_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Registrations that clash with a stored account on username or email."""
    return acc.registration_conflicts(_requests(spark, base), _accounts(spark, base))


def resolve_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Each login resolved to one account's public columns."""
    return acc.resolve_logins(_requests(spark, base), _accounts(spark, base))


def patch_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Profile updates applied in order, usernames and emails kept unique."""
    out = acc.replay_requests(_requests(spark, base), _accounts(spark, base), kinds=("update",))
    return out.select("user_id", "username", "email", "updated_at")


def apply_account_requests(spark: SparkSession, base: str) -> DataFrame:
    """Registrations and profile changes replayed in order into the accounts."""
    requests = _requests(spark, base)
    validity = acc.validate_registrations(requests)
    out = acc.replay_requests(requests, _accounts(spark, base), kinds=("register", "update"), validity=validity)
    return out.select("user_id", "username", "email", "created_at", "updated_at")


def signup_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sign-up cohorts and how many of their accounts stay active."""
    return acc.signup_retention(_accounts(spark, base), read_table(spark, base, "client_actions"))


ACCOUNT_CONFLICTS_SQL = """
SELECT r.request_id, r.username, r.email,
  CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.username = r.username) THEN 'username'
       WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.email = r.email) THEN 'email' END AS conflict
FROM account_requests r WHERE r.kind = 'register'
"""

RESOLVE_ACCOUNTS_SQL = """
WITH l AS (SELECT request_id, user_id, identifier FROM account_requests WHERE kind = 'login'),
t AS (
  SELECT l.request_id,
    CASE WHEN l.user_id IS NOT NULL THEN l.user_id
         ELSE (SELECT min(a.user_id) FROM accounts a WHERE a.username = l.identifier OR a.email = l.identifier) END AS uid
  FROM l)
SELECT t.request_id, a.user_id, a.username, a.email, a.created_at
FROM t LEFT JOIN accounts a ON a.user_id = t.uid
"""

SIGNUP_RETENTION_SQL = """
WITH last AS (SELECT date_trunc('month', max(ts)) AS last FROM client_actions),
members AS (SELECT user_id, created_at, date_trunc('month', created_at) AS cohort FROM accounts),
cohorts AS (
  SELECT cohort, count(*) AS cohort_size, unnest(range(0, date_diff('month', cohort, any_value(last)) + 1)) AS month_index
  FROM members, last GROUP BY cohort),
active AS (
  SELECT cohort, date_diff('month', cohort, date_trunc('month', ts)) AS month_index, count(DISTINCT user_id) AS n
  FROM members JOIN client_actions USING (user_id) WHERE action <> 'inactive' AND ts >= created_at GROUP BY ALL)
SELECT cohort::DATE AS cohort, month_index, cohort_size, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_size AS retention
FROM cohorts LEFT JOIN active USING (cohort, month_index)
"""
