"""Funnels, influence and lockstep groups against plain statements of their rules, on made-up activity."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from socialmart.operators import events, influence, lockstep
from socialmart.schemas import APP_EVENTS, COMMENTS, LIKES, POSTS
from tests.compare import shuffled_rows, without_broadcasts

START = datetime(2024, 3, 1)


def furthest(steps, own, limit):
    """Every way to take the steps in order, by trying all events."""
    best = (0, None)
    series = [(t, t) for name, t in own if name == steps[0]]
    for k, name in enumerate([*steps[1:], None], 1):
        if not series:
            break
        best = (k, min(t for _, t in series))
        series = {(s, t) for n, t in own if n == name for s, before in series if before < t and t - s <= limit}
    return best


@pytest.mark.parametrize("steps", [("view_post", "like_post", "share_post"), ("a", "b", "a", "b"), ("a",)])
def test_funnels_equal_trying_every_series(spark, steps):
    rng = random.Random(4)
    rows, own = [], defaultdict(set)
    for user in range(80):
        for _ in range(rng.randint(0, 14)):
            name, t = rng.choice([*steps, "other"]), START + timedelta(hours=rng.randrange(0, 24 * 15, 7))
            own[user].add((name, t))
            raw = rng.choice([name, f" {name.upper()}\t", name.replace("_", "-")])
            rows += [(rng.randrange(9), raw, user, None, None, t)] * rng.randint(1, 2)
    rows += [(1, steps[0], None, None, None, START), (1, steps[0], 900, None, None, None), (1, None, 901, None, None, START)]
    got = {r.user_id: (r.steps, r.reached_at) for r in events.funnel(spark.createDataFrame(rows, APP_EVENTS), steps).collect()}
    expected = {u: furthest(steps, e, timedelta(days=7)) for u, e in own.items()}
    assert got == {u: e for u, e in expected.items() if e[0]}
    assert {e[0] for e in expected.values()} >= set(range(len(steps)))


def test_influence_equals_a_plain_power_iteration(spark):
    rng = random.Random(5)
    posts = [(p if rng.random() < 0.95 else None, "x", rng.choice([*range(25), None]), START) for p in range(60) for _ in range(rng.choice([1, 1, 2]))]
    comments = [(i, "x", rng.choice([*range(15, 40), None]), rng.choice([*range(70), None]), START) for i in range(80)]
    # One post holds most likes.
    likes = [(i, rng.choice([*range(30, 90), None]), rng.choice([7, 7, 7, *range(8)]), START) for i in range(300)] * 2
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((posts, POSTS), (comments, COMMENTS), (likes, LIKES))]
    got = {r.user_id: (r.backers, r.influence) for r in influence.influence_rank(*tables).collect()}
    authors = defaultdict(set)
    for p, _, a, _ in posts:
        if p is not None and a is not None:
            authors[p].add(a)
    given = {(u, p) for _, _, u, p, _ in comments} | {(u, p) for _, u, p, _ in likes}
    backs = {(u, a) for u, p in given if u is not None for a in authors.get(p, ()) if a != u}
    users = ({a for _, _, a, _ in posts} | {u for _, _, u, _, _ in comments} | {u for _, u, _, _ in likes}) - {None}
    out = {u: sum(a == u for a, _ in backs) for u in users}
    rank = dict.fromkeys(users, 1 / len(users))
    for _ in range(300):
        idle = sum(rank[u] for u in users if not out[u])
        new = dict.fromkeys(users, (0.15 + 0.85 * idle) / len(users))
        for u, v in backs:
            new[v] += 0.85 * rank[u] / out[u]
        rank = new
    assert set(got) == users
    assert all(got[u][0] == sum(b == u for _, b in backs) and abs(got[u][1] / rank[u] - 1) < 1e-8 for u in users)
    assert abs(sum(i for _, i in got.values()) - 1) < 1e-9


def test_rounds_of_influence_shuffle_only_what_is_passed_on(spark):
    rng = random.Random(6)
    size = 6000
    # Every user has one post, and some like far more than others.
    likes = {(u, rng.randrange(size // 2)) for u in range(size) for _ in range(4 if u > 3 else 400)}
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        ([(u, "x", u, START) for u in range(size)], POSTS), ([], COMMENTS), ([(1, u, p, START) for u, p in likes], LIKES))]
    backs = [(u, p) for u, p in likes if u != p]
    out = defaultdict(int)
    for u, _ in backs:
        out[u] += 1
    rank = dict.fromkeys(range(size), 1 / size)
    for _ in range(6):
        new = dict.fromkeys(rank, (0.15 + 0.85 * sum(r for u, r in rank.items() if u not in out)) / size)
        for u, v in backs:
            new[v] += 0.85 * rank[u] / out[u]
        rank = new
    shuffled = {}
    with without_broadcasts(spark):
        for rounds in (2, 6):
            got, shuffled[rounds] = shuffled_rows(spark, lambda: influence.influence_rank(*tables, most_rounds=rounds).collect())
    assert len(got) == size and all(abs(r.influence / rank[r.user_id] - 1) < 1e-9 for r in got)
    assert shuffled[6] - shuffled[2] < 2 * len(backs)


def peeled(likes, window, others, posts):
    """The largest set by taking out accounts one by one, and its groups by all pairs."""
    accounts = {u for u, _, _ in likes}
    while True:
        own = [x for x in likes if x[0] in accounts]
        step = [(u, p, t) for u, p, t in own if len({v for v, q, s in own if q == p and v != u and abs(s - t) <= window}) >= others]
        on = {u: len({p for v, p, _ in step if v == u}) for u in accounts}
        failed = {u for u in accounts if on[u] < posts}
        if not failed:
            break
        accounts -= failed
    group = {u: u for u in accounts}
    for _ in accounts:
        for u, p, t in step:
            for v, q, s in own:
                if q == p and abs(s - t) <= window:
                    group[u] = group[v] = min(group[u], group[v])
    return {u: (group[u], sum(g == group[u] for g in group.values()), on[u]) for u in accounts}


@pytest.mark.parametrize("seed", range(4))
def test_lockstep_groups_equal_plain_peeling(spark, seed):
    rng = random.Random(seed)
    likes = set()
    for crew in range(4):
        members = rng.sample(range(60), rng.randint(3, 7))
        for post in rng.sample(range(25), 4):
            t = START + timedelta(minutes=rng.randrange(3000))
            likes |= {(u, post, t + timedelta(minutes=rng.randrange(0, 14))) for u in members if rng.random() < 0.9}
    likes |= {(rng.randrange(60), rng.choice([1, 1, *range(25)]), START + timedelta(minutes=rng.randrange(3000))) for _ in range(250)}
    rows = [(i, u, p, t) for i, (u, p, t) in enumerate(likes)]
    rows += rows[:40] + [(1, None, 1, START), (2, 3, None, START), (3, 3, 1, None)]
    for rule in (lockstep.LockstepRule(), lockstep.LockstepRule(10, 1, 2)):
        got = {r.user_id: (r.group_id, r.accounts, r.posts) for r in lockstep.lockstep_groups(spark.createDataFrame(rows, LIKES), rule).collect()}
        assert got == peeled(likes, timedelta(minutes=10), rule.others, rule.posts)
    assert got


def test_no_activity(spark):
    none = [spark.createDataFrame([], s) for s in (POSTS, COMMENTS, LIKES)]
    assert influence.influence_rank(*none).isEmpty()
    assert lockstep.lockstep_groups(none[2]).isEmpty()
    assert events.funnel(spark.createDataFrame([], APP_EVENTS)).isEmpty()
