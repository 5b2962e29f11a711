import datetime as dt

from roomwise.operators import accounts as A

T = dt.datetime(2024, 1, 1, 12, 0)
ACC_COLS = ("id bigint, username string, email string, is_verified boolean, is_active boolean, is_superuser boolean, "
            "is_admin boolean, is_staff boolean, created_at timestamp, updated_at timestamp, auth_provider string")


def _accounts(spark, rows):
    full = [(i, u, e, v, a, False, False, False, T, T, p) for i, u, e, v, a, p in rows]
    return spark.createDataFrame(full, ACC_COLS)


def test_signup_rules(spark):
    # made-up accounts and registration requests (no real addresses)
    acc = _accounts(spark, [(1, "taken", "taken@example.com", True, True, "email")])
    s = [
        (1, None, None, None, False, T),
        (2, "a@example.com", "a", 5, False, T),
        (3, "b@example.com", "b", 6, False, T),
        (4, "c@example.com", "c", 68, False, T),
        (5, "d@example.com", "d", 69, False, T),
        (6, " Ann@EXAMPLE.COM ", " ann ", 8, False, T),
        (7, "taken@example.com", "taken", 8, False, T),
        (8, "ann@example.com", "ann", 8, False, T + dt.timedelta(seconds=1)),
        (9, "no-at-sign", "z", 8, False, T),
        (10, "x@nodot", "y", 8, False, T),
        (11, "Ann@example.com", "ann2", 8, False, T + dt.timedelta(seconds=2)),
    ]
    df = spark.createDataFrame(s, "request_id bigint, email string, username string, password_length int, "
                                  "is_superuser boolean, requested_at timestamp")
    out = {r.request_id: r for r in A.validate_signups(df, acc).collect()}
    assert out[1].errors == ["email_missing", "username_missing", "password_length"]
    assert [out[i].accepted for i in (2, 3, 4, 5)] == [False, True, True, False]
    assert out[6].email == "Ann@example.com" and out[6].username == "ann" and out[6].accepted
    assert out[7].errors == ["email_taken", "username_taken"]
    assert out[8].errors == ["username_repeated"]
    assert out[9].errors == ["email_invalid"] and out[10].errors == ["email_invalid"]
    assert out[11].errors == ["email_repeated"]
    imported = A.import_accounts(acc, df).collect()
    assert len(imported) == 1 + sum(r.accepted for r in out.values())
    assert len({r.id for r in imported}) == len(imported)
    assert len({r.email for r in imported}) == len(imported)
    new = [r for r in imported if r.email == "Ann@example.com"][0]
    assert (new.is_verified, new.is_active, new.auth_provider) == (False, True, "email")


def test_login_outcomes(spark):
    # made-up accounts and login attempts
    acc = _accounts(spark, [(1, "s", "s@x.com", True, True, "google"), (2, "u", "u@x.com", False, True, "email"),
                            (3, "v", "v@x.com", True, True, "email"), (4, "d", "d@x.com", True, False, "email")])
    att = spark.createDataFrame(
        [(1, "s@x.com", False), (2, " u@x.com ", True), (3, "v@x.com", True), (4, "v@x.com", False),
         (5, "d@x.com", True), (6, "nobody@x.com", True), (7, "bad", True), (8, None, True), (9, "V@x.com", True)],
        "attempt_id bigint, email string, credentials_ok boolean")
    out = {r.attempt_id: (r.outcome, r.account_id) for r in A.login_outcomes(att, acc).collect()}
    assert out == {1: ("other_provider", 1), 2: ("unverified", 2), 3: ("success", 3), 4: ("bad_credentials", 3),
                   5: ("disabled", 4), 6: ("bad_credentials", None), 7: ("invalid_request", None),
                   8: ("invalid_request", None), 9: ("bad_credentials", None)}


def _serial_usernames(identities, taken):
    """Brute-force check: one identity at a time, first free candidate."""
    used, out = set(taken), {}
    for iid, name, seen in sorted(identities, key=lambda r: (r[2], r[0])):
        base = name.replace(" ", "").lower()
        cand = base
        while cand in used:
            cand += str(iid)
        used.add(cand)
        out[iid] = cand
    return out


def test_assign_usernames_matches_serial_order(spark):
    # made-up display names, chosen so that candidates collide across identities
    ids = [(1, "John Smith", T), (2, "john smith", T), (12, "John", T + dt.timedelta(1)), (3, "john1", T),
           (4, "JOHN SMITH", T - dt.timedelta(1)), (5, "Ann Lee", T), (6, "ann lee", T), (7, "Ér Ic", T)]
    taken = ["johnsmith", "annlee", "annlee6"]
    idf = spark.createDataFrame(ids, "identity_id bigint, name string, seen_at timestamp")
    acc = _accounts(spark, [(100 + i, u, f"{u}@x.com", True, True, "email") for i, u in enumerate(taken)])
    got = {r.identity_id: r.username for r in A.assign_usernames(idf, acc).collect()}
    assert got == _serial_usernames(ids, taken)
    assert len(set(got.values())) == len(got)


def test_reconcile_social_logins(spark):
    acc = _accounts(spark, [(1, "a", "a@x.com", True, True, "google")])
    ids = spark.createDataFrame(
        [(1, "google", "a@x.com", "A", T), (2, "facebook", "a@x.com", "A", T), (3, "twitter", "n@x.com", "N", T),
         (4, "twitter", "n@x.com", "N", T + dt.timedelta(1)), (5, "google", "n@x.com", "N", T + dt.timedelta(2))],
        "identity_id bigint, provider string, email string, name string, seen_at timestamp")
    out = {r.identity_id: (r.outcome, r.account_id) for r in A.reconcile_social_logins(ids, acc).collect()}
    assert out == {1: ("match", 1), 2: ("conflict", 1), 3: ("new", None), 4: ("match", None), 5: ("conflict", None)}


def test_verifications_and_sessions(spark):
    acc = _accounts(spark, [(1, "a", "a@x", False, True, "email"), (2, "b", "b@x", False, True, "email"),
                            (3, "c", "c@x", True, True, "email")])
    five = dt.timedelta(minutes=5)
    clicks = spark.createDataFrame(
        [(1, 1, T, T + five - dt.timedelta(microseconds=1), True), (2, 1, T, T + dt.timedelta(minutes=1), True),
         (3, 2, T, T + five, True), (4, 3, T, T, True), (5, 99, T, T, True), (6, 2, T, T, False)],
        "click_id bigint, user_id bigint, issued_at timestamp, used_at timestamp, signature_ok boolean")
    out = {r.id: r for r in A.apply_verifications(acc, clicks).collect()}
    assert out[1].verified_now and out[1].verified_at == T + dt.timedelta(minutes=1)
    assert not out[2].is_verified and not out[3].verified_now and out[3].is_verified
    ev = spark.createDataFrame(
        [(1, 10, 1, "issued", T), (2, 10, 1, "refreshed", T + dt.timedelta(hours=30)), (3, 11, 2, "issued", T + dt.timedelta(hours=20)),
         (4, 12, 3, "issued", T + dt.timedelta(hours=21)), (5, 12, None, "logout", T + dt.timedelta(hours=22)),
         (6, 13, None, "logout", T + dt.timedelta(hours=23))],
        "event_id bigint, session_id bigint, user_id bigint, kind string, at timestamp")
    act = A.active_sessions(ev).collect()
    assert [(r.session_id, r.user_id) for r in act] == [(11, 2)]


def test_social_accounts_and_verified_table(spark, sf001):
    from roomwise.sources.tables import read_table

    acc = read_table(spark, sf001, "accounts")
    ids = read_table(spark, sf001, "social_logins")
    created = A.social_accounts(ids, acc).collect()
    n_new = A.reconcile_social_logins(ids, acc).where("outcome = 'new'").count()
    assert len(created) == n_new
    existing_names = {r.username for r in acc.select("username").collect()}
    existing_ids = {r.id for r in acc.select("id").collect()}
    assert len({r.username for r in created}) == len(created)
    assert not ({r.username for r in created} & existing_names)
    assert not ({r.id for r in created} & existing_ids)
    assert all(r.is_verified and r.auth_provider in ("google", "facebook", "twitter") for r in created)
    clicks = read_table(spark, sf001, "verify_clicks")
    table = A.verified_accounts(acc, clicks)
    assert table.columns == A.ACCOUNT_COLUMNS and table.count() == acc.count()
    flags = {r.id: r.is_verified for r in A.apply_verifications(acc, clicks).collect()}
    assert all(flags[r.id] == r.is_verified for r in table.collect())
