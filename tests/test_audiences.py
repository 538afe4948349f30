"""The join of post audiences against comparing all pairs, on made-up likes."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from socialmart.operators.audiences import AudienceRule, shared_audiences
from socialmart.schemas import LIKES
from tests.compare import shuffled_rows, without_broadcasts


def made_up_likes(seed):
    """Sixty posts with sets of likers that overlap, one that everybody likes, two accounts that like everything."""
    rng = random.Random(seed)
    crowds = [rng.sample(range(200), rng.randint(3, 25)) for _ in range(12)]
    pairs = [(u, 99) for u in range(200)] + [(u, p) for u in (500, 501) for p in range(60)]
    for post in range(60):
        pairs += [(u, post) for u in rng.choice(crowds) if rng.random() < 0.7]
    pairs += [(None, 3), (4, None), (None, None)]
    return pairs + rng.choices(pairs, k=80)


@pytest.mark.parametrize("rule", [AudienceRule(), AudienceRule(0.5, 1), AudienceRule(0.05, 3), AudienceRule(1.0, 2), AudienceRule(0.8, 4)])
def test_equals_comparing_all_pairs(spark, rule):
    likes = made_up_likes(repr(rule))
    who = defaultdict(set)
    for u, p in likes:
        if u is not None and p is not None:
            who[p].add(u)
    want = {(a, b): (len(who[a] & who[b]), len(who[a] & who[b]) / len(who[a] | who[b])) for a, b in combinations(sorted(who), 2)}
    want = {k: v for k, v in want.items() if v[0] >= rule.common and v[1] >= rule.overlap}
    got = shared_audiences(spark.createDataFrame([(1, u, p, None) for u, p in likes], LIKES), rule).collect()
    assert {(r.post_a, r.post_b): (r.common, r.overlap) for r in got} == want
    assert len(got) == len(want)


def test_no_likes_and_rules_without_meaning(spark):
    assert shared_audiences(spark.createDataFrame([], LIKES)).count() == 0
    for rule in ((0.0, 2), (1.1, 2), (0.2, 0)):
        with pytest.raises(ValueError):
            AudienceRule(*rule)


def test_audiences_are_not_shuffled_for_every_pair(spark):
    # Sixty posts share four users; thirty-six others like each.
    likes = [(1, u if u < 4 else 1000 * post + u, post, None) for post in range(60) for u in range(40)]
    with without_broadcasts(spark):
        pairs, rows = shuffled_rows(spark, lambda: shared_audiences(spark.createDataFrame(likes, LIKES), AudienceRule(0.05, 1)).collect())
    assert len(pairs) == 60 * 59 // 2 and {(r.common, r.overlap) for r in pairs} == {(4, 4 / 76)}
    assert rows < 20 * len(pairs)


def test_pairs_that_share_too_few_users_are_not_shuffled(spark):
    # Ten thousand posts in a square: those of a row share one user, those of a column another, and each has one of its own.
    likes = [(1, user, 100 * row + column, None) for row in range(100) for column in range(100)
             for user in (row, 1000 + column, 10_000 + 100 * row + column)]
    with without_broadcasts(spark):
        pairs, rows = shuffled_rows(spark, lambda: shared_audiences(spark.createDataFrame(likes, LIKES)).collect())
    assert not pairs
    assert rows < 15 * len(likes)


@pytest.mark.parametrize("crowd", [70, 300])
def test_audiences_with_more_users_than_marks(spark, crowd):
    # Of two posts' users, exactly a fifth like both; a third post falls one user short.
    half, both = 3 * crowd, range(crowd)
    likes = [(1, u, 1, None) for u in range(half)] + [(1, u, 2, None) for u in [*both, *range(half, 2 * half)][:half]]
    likes += [(1, u, 3, None) for u in [*range(crowd - 1), *range(3 * half, 4 * half)][:half]]
    got = {(r.post_a, r.post_b): (r.common, r.overlap) for r in shared_audiences(spark.createDataFrame(likes, LIKES)).collect()}
    assert got[1, 2] == (crowd, 0.2) and (1, 3) not in got
