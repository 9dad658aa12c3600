"""What a revised card would change, on the smallest landed tables."""

from __future__ import annotations

from collections import Counter

import pytest

from pricewise import jobs
from pricewise.plans import audit as au
from pricewise.sources.tables import Tables


def test_revision_compares_two_audits_of_the_same_lines(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    revised = au.next_card_sheet(t, card)
    assert revised.file_id == card.file_id and revised.quarter_loose != card.quarter_loose
    detail = {(r.file_id, r.row_no): r for r in au.audit_by_period(t, card, jobs.CATEGORY, carried=["investment"]).collect()}
    other = {(r.file_id, r.row_no): r for r in au.audit_by_period(t, revised, jobs.CATEGORY, quarter_filter=False).collect()}
    lines, invested = Counter(), Counter()
    for key, r in detail.items():
        pair = (r.customer, r.justification, other[key].justification)
        lines[pair] += 1
        invested[pair] += r.investment if r.investment is not None and r.investment == r.investment else 0
    got = {tuple(r)[:3]: (r.lines, r.investment) for r in au.card_revision_impact(t, card, revised, jobs.CATEGORY).collect()}
    assert {k: n for k, (n, _) in got.items()} == lines
    assert all(got[k][1] == pytest.approx(invested[k]) for k in lines)
    same = au.card_revision_impact(t, card, card, jobs.CATEGORY).collect()
    assert all(r.verdict_before == r.verdict_after for r in same) and sum(r.lines for r in same) == len(detail)
