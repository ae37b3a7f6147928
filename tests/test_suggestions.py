"""Suggested repositories beat the most joined ones and never depend on later events."""

from __future__ import annotations

from collections import defaultdict

from commitscope import runs
from commitscope.plans import learning, suggestions


def test_suggestions_are_new_complete_and_better_than_the_most_joined(spark, data_root, scratch):
    events = runs._t(spark, f"{data_root}/sf0.1", "membership_event")
    root = f"{scratch}/models/suggestions"
    found = suggestions.repository_suggestions(spark, events, root).collect()
    known, later = defaultdict(set), defaultdict(set)
    for row in suggestions.first_joins(events).collect():
        (known if str(row.joined) < "2024-06-01" else later)[row.contributor_id].add(row.repository_id)
    members = defaultdict(int)
    for repositories in known.values():
        for repository in repositories:
            members[repository] += 1
    offered = defaultdict(list)
    for row in sorted(found, key=lambda r: (r.contributor_id, r.rank)):
        offered[row.contributor_id].append(row.repository_id)
        assert row.rank == len(offered[row.contributor_id])
    assert offered.keys() == known.keys()
    order = sorted(members, key=lambda r: (-members[r], r))
    hits = most_joined = 0
    for contributor, repositories in offered.items():
        assert len(set(repositories)) == min(10, len(members) - len(known[contributor]))
        assert not known[contributor] & set(repositories)
        hits += len(later[contributor] & set(repositories))
        most_joined += len(later[contributor] & set([r for r in order if r not in known[contributor]][:10]))
    scores = {r.metric: r.value for r in learning.held_out_metric(spark, root).collect()}
    assert scores == {"hits": hits, "hits_of_most_joined": most_joined}
    assert hits >= 1.5 * most_joined


def test_later_events_do_not_change_suggestions(spark, data_root, scratch):
    events = runs._t(spark, f"{data_root}/odd", "membership_event")
    args = (f"{scratch}/models/suggestions-cut", "2023-06-01", 5)
    whole = suggestions.repository_suggestions(spark, events, *args).collect()
    assert sorted(whole) == sorted(suggestions.repository_suggestions(spark, events.where("date < '2023-06-01'"), *args).collect())
    assert suggestions.repository_suggestions(spark, events, args[0], "1960-01-01").count() == 0
