"""Account-table jobs: bulk sign-up validation and import, verification, login outcomes,
social-identity reconciliation, username assignment, reset matching, sessions and audits.

The rules of the account backend are applied to whole tables at once. No job sees a
password or token: inputs carry facts such as ``password_length`` and ``credentials_ok``.
Joins against the account table are plain equi-joins; AQE broadcasts the account side
when its measured size allows and splits skewed keys (one address under attack) otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.functions.text import email_is_valid, normalise_email, strip_space

MAX_LENGTH = 255
PASSWORD_MIN, PASSWORD_MAX = 6, 68
VERIFY_LIFETIME = "INTERVAL 5 MINUTES"
SESSION_LIFETIME = "INTERVAL 1 DAY"
EMAIL_PROVIDER = "email"


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def email_rule_fails(email: Column) -> Column:
    """True when a trimmed email is missing or breaks the email rule."""
    return _missing(email) | ~F.coalesce(email_is_valid(email), F.lit(False))


def validate_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every request with its normalised email and username, all error codes in rule order, and accepted.

    Repeats are judged against the earliest earlier request (by requested_at, then
    request_id) that passes the first eight rules, found with one partial aggregation per
    field and joined back, so no request is ever compared with all others.
    """
    s = signups.select("request_id", "requested_at", "password_length",
                       normalise_email(F.col("email")).alias("email"), strip_space(F.col("username")).alias("username"))
    emails = accounts.select(F.col("email").alias("_taken_email")).distinct()
    names = accounts.select(F.col("username").alias("_taken_name")).distinct()
    s = s.join(emails, s["email"] == emails["_taken_email"], "left").join(
        names, s["username"] == names["_taken_name"], "left")
    e, u, p = F.col("email"), F.col("username"), F.col("password_length")
    base = F.array_compact(F.array(
        F.when(_missing(e), "email_missing"),
        F.when(~_missing(e) & ~F.coalesce(email_is_valid(e), F.lit(False)), "email_invalid"),
        F.when(F.length(e) > MAX_LENGTH, "email_too_long"),
        F.when(_missing(u), "username_missing"),
        F.when(F.length(u) > MAX_LENGTH, "username_too_long"),
        F.when(p.isNull() | (p < PASSWORD_MIN) | (p > PASSWORD_MAX), "password_length"),
        F.when(F.col("_taken_email").isNotNull(), "email_taken"),
        F.when(F.col("_taken_name").isNotNull(), "username_taken"),
    ))
    s = s.select("request_id", "requested_at", "email", "username", base.alias("base_errors"),
                 F.struct("requested_at", "request_id").alias("_order"))
    clean = s.where(F.size("base_errors") == 0)
    first_email = clean.where(e.isNotNull()).groupBy(F.col("email").alias("_fe")).agg(F.min("_order").alias("_fe_first"))
    first_name = clean.where(u.isNotNull()).groupBy(F.col("username").alias("_fu")).agg(F.min("_order").alias("_fu_first"))
    s = s.join(first_email, s["email"] == first_email["_fe"], "left").join(
        first_name, s["username"] == first_name["_fu"], "left")
    repeated = F.array_compact(F.array(
        F.when(F.col("_fe_first") < F.col("_order"), "email_repeated"),
        F.when(F.col("_fu_first") < F.col("_order"), "username_repeated"),
    ))
    errors = F.concat(F.col("base_errors"), repeated)
    return s.select("request_id", "email", "username", errors.alias("errors")).withColumn(
        "accepted", F.size("errors") == 0)


def import_accounts(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """The account table plus one new account per accepted request, with default flags.

    New ids follow the largest existing id, offset by the request id, so they are unique,
    unused and the same on every run.
    """
    return with_new_accounts(accounts, signups, validate_signups(signups, accounts).where("accepted"))


def with_new_accounts(accounts: DataFrame, signups: DataFrame, accepted: DataFrame) -> DataFrame:
    """The account table and one account for each accepted request, as ``validate_signups`` gives them."""
    v = accepted.select("request_id", "email", "username")
    req = signups.select("request_id", "is_superuser", "requested_at")
    new = v.join(req, "request_id")
    max_id = accounts.agg(F.max("id")).scalar()
    min_req = signups.agg(F.min("request_id")).scalar()
    new = new.select(
        (F.coalesce(max_id, F.lit(0)) + F.lit(1) + F.col("request_id") - min_req).cast("long").alias("id"),
        "username", "email",
        F.lit(False).alias("is_verified"), F.lit(True).alias("is_active"),
        F.col("is_superuser"), F.col("is_superuser").alias("is_admin"), F.col("is_superuser").alias("is_staff"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
        F.lit(EMAIL_PROVIDER).alias("auth_provider"),
    )
    cols = ["id", "username", "email", "is_verified", "is_active", "is_superuser", "is_admin", "is_staff",
            "created_at", "updated_at", "auth_provider"]
    return accounts.select(*cols).unionByName(new.select(*cols))


def apply_verifications(accounts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per account: verified afterwards, verified by this batch, and the first qualifying use."""
    age = F.col("used_at") - F.col("issued_at")
    ok = clicks.where(
        F.col("signature_ok") & F.col("used_at").isNotNull()
        & (F.col("used_at") >= F.col("issued_at")) & (age < F.expr(VERIFY_LIFETIME)))
    first = ok.groupBy("user_id").agg(F.min("used_at").alias("first_use"))
    j = accounts.select("id", "is_verified").join(first, accounts["id"] == first["user_id"], "left")
    now = ~F.col("is_verified") & F.col("first_use").isNotNull()
    return j.select("id", (F.col("is_verified") | F.col("first_use").isNotNull()).alias("is_verified"),
                    now.alias("verified_now"), F.when(now, F.col("first_use")).alias("verified_at"))


def login_outcomes(attempts: DataFrame, accounts: DataFrame, *keep: str) -> DataFrame:
    """Each attempt's outcome by the ordered rules, with the matched account id and the columns to ``keep``."""
    a = attempts.select("attempt_id", "credentials_ok", strip_space(F.col("email")).alias("email"), *keep)
    acc = accounts.select(F.col("email").alias("_acc_email"), F.col("id").alias("account_id"),
                          "auth_provider", "is_active", "is_verified")
    j = a.join(acc, a["email"] == acc["_acc_email"], "left")
    matched = F.col("account_id").isNotNull()
    outcome = (
        F.when(email_rule_fails(F.col("email")), "invalid_request")
        .when(matched & (F.col("auth_provider") != EMAIL_PROVIDER), "other_provider")
        .when(~matched | ~F.col("credentials_ok"), "bad_credentials")
        .when(~F.col("is_active"), "disabled")
        .when(~F.col("is_verified"), "unverified")
        .otherwise("success")
    )
    return j.select("attempt_id", "account_id", outcome.alias("outcome"), *keep)


def reconcile_social_logins(identities: DataFrame, accounts: DataFrame, *keep: str) -> DataFrame:
    """Each identity matched, in conflict, or new, in (seen_at, identity_id) order, with the columns to ``keep``.

    An email unknown to the account table is created by its first identity; later
    identities with that email compare their provider with the one it was created with.
    """
    acc = accounts.select(F.col("email").alias("_acc_email"), F.col("id").alias("_acc_id"),
                          F.col("auth_provider").alias("_acc_provider"))
    i = identities.select("identity_id", "provider", "email", F.struct("seen_at", "identity_id").alias("_order"), *keep)
    j = i.join(acc, i["email"] == acc["_acc_email"], "left")
    unknown = j.where(F.col("_acc_id").isNull())
    creators = unknown.groupBy(F.col("email").alias("_new_email")).agg(
        F.min("_order").alias("_first"), F.min_by("provider", "_order").alias("_new_provider"))
    j = j.join(creators, j["email"] == creators["_new_email"], "left")
    known = F.col("_acc_id").isNotNull()
    outcome = (
        F.when(known & (F.col("provider") == F.col("_acc_provider")), "match")
        .when(known, "conflict")
        .when(F.col("_first") == F.col("_order"), "new")
        .when(F.col("provider") == F.col("_new_provider"), "match")
        .otherwise("conflict")
    )
    return j.select("identity_id", outcome.alias("outcome"), F.col("_acc_id").alias("account_id"), *keep)


def username_base(name: Column) -> Column:
    """Display name without U+0020 spaces, lower-cased (other white space stays)."""
    return F.lower(F.regexp_replace(name, " ", ""))


def assign_usernames(new_identities: DataFrame, accounts: DataFrame, checkpoint=None) -> DataFrame:
    """A free username for each identity creating an account: base, base+id, base+id+id, ...

    Identities are served in (seen_at, identity_id) order: each takes its first candidate
    that no account holds and no earlier identity took. This is computed by rounds of
    deferred acceptance with that order as the common priority, which gives exactly the
    serial result: every identity proposes its current candidate, each candidate keeps its
    best proposer, and the others move to their next candidate. A round is one shuffle;
    rounds stop when nobody is turned away. ``checkpoint`` (a DataFrame -> DataFrame
    function, e.g. a reliable ``DataFrame.checkpoint``) cuts the lineage between rounds.
    """
    taken = accounts.select(F.col("username").alias("cand")).distinct().withColumn("_taken", F.lit(True))
    state = new_identities.select(
        "identity_id", username_base(F.col("name")).alias("base"),
        F.col("identity_id").cast("string").alias("_s"),
        F.struct("seen_at", "identity_id").alias("_prio"), F.lit(0).alias("k"))
    while True:
        prop = state.withColumn("cand", F.concat(F.col("base"), F.repeat(F.col("_s"), F.col("k"))))
        prop = prop.join(taken, "cand", "left")
        best = prop.where(F.col("_taken").isNull()).groupBy("cand").agg(F.min("_prio").alias("_best"))
        prop = prop.join(best, "cand", "left")
        won = F.col("_taken").isNull() & (F.col("_best") == F.col("_prio"))
        nxt = prop.select("identity_id", "base", "_s", "_prio", "cand", won.alias("won"),
                          F.when(won, F.col("k")).otherwise(F.col("k") + 1).alias("k"))
        if checkpoint is not None:
            nxt = checkpoint(nxt)
        losers = nxt.where(~F.col("won")).limit(1).count()
        state = nxt.select("identity_id", "base", "_s", "_prio", "k")
        if losers == 0:
            return nxt.select("identity_id", "base", F.col("cand").alias("username"))


ACCOUNT_COLUMNS = ["id", "username", "email", "is_verified", "is_active", "is_superuser", "is_admin", "is_staff",
                   "created_at", "updated_at", "auth_provider"]


def social_accounts(identities: DataFrame, accounts: DataFrame, checkpoint=None) -> DataFrame:
    """Accounts to append for identities whose email is new: verified, active, with the
    identity's provider and an assigned username. Ids follow the largest existing id."""
    new = reconcile_social_logins(identities, accounts).where(F.col("outcome") == "new").select("identity_id")
    return created_accounts(identities.join(new, "identity_id", "left_semi"), accounts, checkpoint)


def created_accounts(ids: DataFrame, accounts: DataFrame, checkpoint=None) -> DataFrame:
    """An account for each of these identities, with a username that no account and no other identity has."""
    names = assign_usernames(ids, accounts, checkpoint=checkpoint)
    max_id = accounts.agg(F.max("id")).scalar()
    min_identity = ids.agg(F.min("identity_id")).scalar()
    rows = ids.join(names.select("identity_id", "username"), "identity_id")
    return rows.select(
        (F.coalesce(max_id, F.lit(0)) + F.lit(1) + F.col("identity_id") - min_identity).cast("long").alias("id"),
        "username", "email", F.lit(True).alias("is_verified"), F.lit(True).alias("is_active"),
        F.lit(False).alias("is_superuser"), F.lit(False).alias("is_admin"), F.lit(False).alias("is_staff"),
        F.col("seen_at").alias("created_at"), F.col("seen_at").alias("updated_at"),
        F.col("provider").alias("auth_provider"),
    )


def verified_accounts(accounts: DataFrame, clicks: DataFrame) -> DataFrame:
    """The account table with ``is_verified`` (and ``updated_at`` of changed rows) updated."""
    v = apply_verifications(accounts, clicks).select("id", F.col("is_verified").alias("_v"), "verified_now",
                                                     "verified_at")
    j = accounts.join(v, "id", "left")
    return j.select(*[
        F.coalesce(F.col("_v"), F.col("is_verified")).alias("is_verified") if c == "is_verified"
        else F.when(F.col("verified_now"), F.col("verified_at")).otherwise(F.col("updated_at")).alias("updated_at")
        if c == "updated_at" else F.col(c) for c in ACCOUNT_COLUMNS])


def updated_accounts(accounts: DataFrame, signups: DataFrame, identities: DataFrame, clicks: DataFrame,
                     saved: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """The account table after registrations, social identities and email verifications, in this order.

    Returns ``accounts``, ``refused`` (registrations with their errors) and ``conflicts`` (identities whose email
    belongs to another provider). Identities are matched with the accounts that registrations just
    created, so no two sources give away the same email or username. Clicks verify only accounts that were
    there before. ``saved`` writes an intermediate table under a name and reads it again.
    """
    judged = saved(validate_signups(signups, accounts), "signups")
    known = saved(with_new_accounts(accounts, signups, judged.where("accepted")), "imported")
    outcomes = saved(reconcile_social_logins(identities, known), "identities")
    new = identities.join(outcomes.where("outcome = 'new'"), "identity_id", "left_semi")
    created = created_accounts(new, known, checkpoint=lambda rows: saved(rows, "usernames"))
    verified = apply_verifications(accounts, clicks).where("verified_now").select("id", "verified_at")
    merged = known.unionByName(created).join(verified, "id", "left").withColumns({
        "is_verified": F.col("is_verified") | F.col("verified_at").isNotNull(), "updated_at": F.greatest("updated_at", "verified_at")})
    return {"accounts": merged.select(*ACCOUNT_COLUMNS), "refused": judged.where("not accepted").drop("accepted"),
            "conflicts": identities.join(outcomes.where("outcome = 'conflict'"), "identity_id", "left_semi").select("identity_id", "provider", "email", "seen_at")}


def match_reset_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reset requests whose trimmed email is an account's email, with that account's id."""
    r = requests.select("request_id", strip_space(F.col("email")).alias("email"))
    acc = accounts.select(F.col("email").alias("_acc_email"), F.col("id").alias("account_id"))
    return r.join(acc, r["email"] == acc["_acc_email"], "inner").select("request_id", "account_id")


def active_sessions(events: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Sessions usable at ``as_of`` (default: the latest event): issued within a day, not logged out.

    One partial aggregation per session finds its latest issue and any logout up to
    ``as_of``; refreshes do not extend the lifetime.
    """
    if as_of is None:
        as_of = events.agg(F.max("at")).scalar()
    upto = F.col("at") <= as_of
    issued = (F.col("kind") == "issued") & upto
    g = events.groupBy("session_id").agg(
        F.max_by(F.struct("at", "user_id"), F.when(issued, F.struct("at", "event_id"))).alias("last_issue"),
        F.max((F.col("kind") == "logout") & upto).alias("logged_out"),
    )
    issued_at = F.col("last_issue.at")
    active = g.where(issued_at.isNotNull() & (issued_at > as_of - F.expr(SESSION_LIFETIME))
                     & ~F.coalesce(F.col("logged_out"), F.lit(False)))
    return active.select("session_id", F.col("last_issue.user_id").alias("user_id"), issued_at.alias("issued_at"),
                         (issued_at + F.expr(SESSION_LIFETIME)).alias("expires_at"))


def account_activity(accounts: DataFrame, attempts: DataFrame, identities: DataFrame, events: DataFrame,
                     requests: DataFrame) -> DataFrame:
    """Per account: its last use and how often it was signed in to, refused, and asked to be reset.

    Successful logins, matched social identities and sessions issued or refreshed are use; logouts,
    failures and reset requests are not. Every source becomes rows of (id, used_at, counts), which one
    aggregation adds up before they are shuffled, so an account under attack is no hot key.
    """
    counts = ["logins", "failed_logins", "social_logins", "sessions", "reset_requests"]

    def rows(source: DataFrame, account: str, used_at: Column, **counted: Column) -> DataFrame:
        return source.where(F.col(account).isNotNull()).select(
            F.col(account).alias("id"), used_at.cast("timestamp").alias("used_at"), *[counted.get(c, F.lit(False)).cast("long").alias(c) for c in counts])

    success, refused = F.col("outcome") == "success", F.col("outcome") == "bad_credentials"
    logins = login_outcomes(attempts, accounts, "attempted_at").where(success | refused)
    social = reconcile_social_logins(identities, accounts, "seen_at").where(F.col("outcome") == "match")
    sessions = events.where(F.col("kind").isin("issued", "refreshed")).groupBy("user_id", "session_id").agg(
        F.max("at").alias("at"), F.max(F.col("kind") == "issued").alias("issued"))
    used = (rows(logins, "account_id", F.when(success, F.col("attempted_at")), logins=success, failed_logins=refused)
            .unionByName(rows(social, "account_id", F.col("seen_at"), social_logins=F.lit(True)))
            .unionByName(rows(sessions, "user_id", F.col("at"), sessions=F.col("issued")))
            .unionByName(rows(match_reset_requests(requests, accounts), "account_id", F.lit(None), reset_requests=F.lit(True))))
    total = used.groupBy("id").agg(F.max("used_at").alias("last_used_at"), *[F.sum(c).alias(c) for c in counts])
    return accounts.select("id", "auth_provider").join(total, "id", "left").select(
        "id", "auth_provider", "last_used_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def account_listing(accounts: DataFrame) -> DataFrame:
    """Administrator listing; no credential column is ever selected."""
    return accounts.select("id", "username", "email", "auth_provider", "created_at")


def email_case_clashes(accounts: DataFrame) -> DataFrame:
    """Groups of accounts whose emails are equal once lower-cased, with sorted ids."""
    g = accounts.groupBy(F.lower("email").alias("email_lower")).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
    return g.where(F.col("n") >= 2)


def failed_logins_per_email(attempts: DataFrame) -> DataFrame:
    """Per trimmed email: attempts, failed credentials and the last attempt."""
    a = attempts.where(F.col("email").isNotNull())
    return a.groupBy(strip_space(F.col("email")).alias("email")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("credentials_ok")).alias("failed"),
        F.max("attempted_at").alias("last_attempt_at"),
    )


def distinct_login_emails_approx(attempts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact attempts and approximate distinct normalised emails (HyperLogLog++)."""
    a = attempts.where(F.col("email").isNotNull())
    return a.groupBy(F.to_date("attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.approx_count_distinct(F.lower(strip_space(F.col("email"))), rsd).alias("emails"),
    )


# DuckDB statements over the same tables (registered as views under their names), stating
# what some of the jobs above return; the test suite compares the jobs with them.

ACCOUNT_LISTING_SQL = """
SELECT id, username, email, auth_provider, created_at FROM accounts
"""

FAILED_LOGINS_PER_EMAIL_SQL = """
SELECT regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS email,
       count(*) AS attempts,
       count(*) FILTER (WHERE NOT credentials_ok) AS failed,
       max(attempted_at) AS last_attempt_at
FROM login_attempts WHERE email IS NOT NULL
GROUP BY 1
"""

MATCH_RESET_REQUESTS_SQL = """
SELECT r.request_id, a.id AS account_id
FROM reset_requests r JOIN accounts a ON regexp_replace(r.email, '^\\s+|\\s+$', '', 'g') = a.email
"""

EMAIL_CASE_CLASHES_SQL = """
SELECT lower(email) AS email_lower, count(*) AS n, list_sort(list(id)) AS ids
FROM accounts GROUP BY 1 HAVING count(*) >= 2
"""

APPLY_VERIFICATIONS_SQL = """
WITH ok AS (
  SELECT user_id, min(used_at) AS first_use FROM verify_clicks
  WHERE signature_ok AND used_at IS NOT NULL AND used_at >= issued_at
    AND used_at - issued_at < INTERVAL 5 MINUTE
  GROUP BY user_id)
SELECT a.id, a.is_verified OR ok.first_use IS NOT NULL AS is_verified,
       NOT a.is_verified AND ok.first_use IS NOT NULL AS verified_now,
       CASE WHEN NOT a.is_verified AND ok.first_use IS NOT NULL THEN ok.first_use END AS verified_at
FROM accounts a LEFT JOIN ok ON a.id = ok.user_id
"""

ACTIVE_SESSIONS_SQL = """
WITH m AS (SELECT max("at") AS as_of FROM session_events),
issued AS (
  SELECT session_id, arg_max(user_id, ("at", event_id)) AS user_id, max("at") AS issued_at
  FROM session_events, m WHERE kind = 'issued' AND "at" <= m.as_of GROUP BY session_id),
gone AS (SELECT DISTINCT session_id FROM session_events, m WHERE kind = 'logout' AND "at" <= m.as_of)
SELECT i.session_id, i.user_id, i.issued_at, i.issued_at + INTERVAL 1 DAY AS expires_at
FROM issued i, m
WHERE i.issued_at > m.as_of - INTERVAL 1 DAY AND i.session_id NOT IN (SELECT session_id FROM gone)
"""

RECONCILE_SOCIAL_LOGINS_SQL = """
WITH j AS (
  SELECT s.identity_id, s.provider, s.email, s.seen_at, a.id AS acc_id, a.auth_provider AS acc_provider
  FROM social_logins s LEFT JOIN accounts a ON s.email = a.email),
firsts AS (
  SELECT email, arg_min(identity_id, (seen_at, identity_id)) AS first_id,
         arg_min(provider, (seen_at, identity_id)) AS first_provider
  FROM j WHERE acc_id IS NULL GROUP BY email)
SELECT j.identity_id,
       CASE WHEN j.acc_id IS NOT NULL AND j.provider = j.acc_provider THEN 'match'
            WHEN j.acc_id IS NOT NULL THEN 'conflict'
            WHEN j.identity_id = f.first_id THEN 'new'
            WHEN j.provider = f.first_provider THEN 'match'
            ELSE 'conflict' END AS outcome,
       j.acc_id AS account_id
FROM j LEFT JOIN firsts f ON j.email = f.email
"""

# White space removed around typed values, and the email rule, in DuckDB's regular
# expressions (Java's \s also covers the vertical tab, which RE2's \s does not).
_WS_SQL = r"[\t\n\x{0B}\f\r \p{Z}\x{85}\x{1C}-\x{1F}]"
_STRIP_SQL = "regexp_replace({x}, '^" + _WS_SQL + "+|" + _WS_SQL + "+$', '', 'g')"
_VALID_EMAIL_SQL = (
    "(length({x}) - length(replace({x}, '@', '')) = 1"
    " AND regexp_matches(split_part({x}, '@', 1), '^[^@\\t\\n\\x{0B}\\f\\r \\p{Z}]+$')"
    " AND regexp_matches(split_part({x}, '@', 2), '^[\\p{L}\\p{N}-]+(\\.[\\p{L}\\p{N}-]+)+$'))"
)


def _strip_sql(x: str) -> str:
    return _STRIP_SQL.replace("{x}", x)


def _valid_email_sql(x: str) -> str:
    return _VALID_EMAIL_SQL.replace("{x}", x)


VALIDATE_SIGNUPS_SQL = f"""
WITH t AS (
  SELECT request_id, requested_at, password_length, {_strip_sql("email")} AS te, {_strip_sql("username")} AS username
  FROM signups),
n AS (
  SELECT *, CASE WHEN strpos(te, '@') > 0
                 THEN regexp_extract(te, '(?s)^(.*@)', 1) || lower(regexp_extract(te, '(?s)@([^@]*)$', 1))
                 ELSE te END AS email
  FROM t),
b AS (
  SELECT n.*, list_filter([
      CASE WHEN email IS NULL OR email = '' THEN 'email_missing' END,
      CASE WHEN NOT (email IS NULL OR email = '') AND NOT coalesce({_valid_email_sql("email")}, false) THEN 'email_invalid' END,
      CASE WHEN length(email) > 255 THEN 'email_too_long' END,
      CASE WHEN username IS NULL OR username = '' THEN 'username_missing' END,
      CASE WHEN length(username) > 255 THEN 'username_too_long' END,
      CASE WHEN password_length IS NULL OR password_length < 6 OR password_length > 68 THEN 'password_length' END,
      CASE WHEN email IN (SELECT email FROM accounts) THEN 'email_taken' END,
      CASE WHEN username IN (SELECT username FROM accounts) THEN 'username_taken' END
    ], lambda x: x IS NOT NULL) AS base
  FROM n),
fe AS (SELECT email, min((requested_at, request_id)) AS first FROM b WHERE len(base) = 0 AND email IS NOT NULL GROUP BY email),
fu AS (SELECT username, min((requested_at, request_id)) AS first FROM b WHERE len(base) = 0 AND username IS NOT NULL GROUP BY username),
e AS (
  SELECT b.request_id, b.email, b.username, list_concat(b.base, list_filter([
      CASE WHEN fe.first < (b.requested_at, b.request_id) THEN 'email_repeated' END,
      CASE WHEN fu.first < (b.requested_at, b.request_id) THEN 'username_repeated' END], lambda x: x IS NOT NULL)) AS errors
  FROM b LEFT JOIN fe ON fe.email = b.email LEFT JOIN fu ON fu.username = b.username)
SELECT request_id, email, username, errors, len(errors) = 0 AS accepted FROM e
"""

LOGIN_OUTCOMES_SQL = f"""
WITH a AS (SELECT attempt_id, credentials_ok, {_strip_sql("email")} AS email FROM login_attempts)
SELECT a.attempt_id, acc.id AS account_id, CASE
    WHEN a.email IS NULL OR a.email = '' OR NOT coalesce({_valid_email_sql("a.email")}, false) THEN 'invalid_request'
    WHEN acc.id IS NOT NULL AND acc.auth_provider <> 'email' THEN 'other_provider'
    WHEN acc.id IS NULL OR NOT a.credentials_ok THEN 'bad_credentials'
    WHEN NOT acc.is_active THEN 'disabled'
    WHEN NOT acc.is_verified THEN 'unverified'
    ELSE 'success' END AS outcome
FROM a LEFT JOIN accounts acc ON acc.email = a.email
"""

ACCOUNT_ACTIVITY_SQL = f"""
WITH l AS (SELECT o.*, t.attempted_at FROM ({LOGIN_OUTCOMES_SQL}) o JOIN login_attempts t USING (attempt_id)),
s AS (SELECT o.*, t.seen_at FROM ({RECONCILE_SOCIAL_LOGINS_SQL}) o JOIN social_logins t USING (identity_id) WHERE outcome = 'match'),
logins AS (
  SELECT account_id AS id, count(*) FILTER (WHERE outcome = 'success') AS n, count(*) FILTER (WHERE outcome = 'bad_credentials') AS failed,
         max(attempted_at) FILTER (WHERE outcome = 'success') AS used_at
  FROM l GROUP BY 1),
social AS (SELECT account_id AS id, count(*) AS n, max(seen_at) AS used_at FROM s GROUP BY 1),
sessions AS (
  SELECT user_id AS id, count(DISTINCT session_id) FILTER (WHERE kind = 'issued') AS n, max("at") AS used_at
  FROM session_events WHERE kind IN ('issued', 'refreshed') GROUP BY 1),
resets AS (SELECT account_id AS id, count(*) AS n FROM ({MATCH_RESET_REQUESTS_SQL}) GROUP BY 1)
SELECT a.id, a.auth_provider, greatest(l.used_at, s.used_at, e.used_at) AS last_used_at, coalesce(l.n, 0) AS logins,
       coalesce(l.failed, 0) AS failed_logins, coalesce(s.n, 0) AS social_logins, coalesce(e.n, 0) AS sessions, coalesce(r.n, 0) AS reset_requests
FROM accounts a LEFT JOIN logins l ON l.id = a.id LEFT JOIN social s ON s.id = a.id
LEFT JOIN sessions e ON e.id = a.id LEFT JOIN resets r ON r.id = a.id
"""
