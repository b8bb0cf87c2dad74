"""Personal data in notations that no strict pattern finds.  All identifiers are made up for the tests."""

from __future__ import annotations

from aeroflux.llm import personal_data


def _spans(spark, texts):
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}


def test_known_identifiers_are_found_in_other_notations(spark):
    spans = _spans(spark, ["+1 (555) 010-0007", "call me at 1 (555) 010-0007", "call me at 1 (555) 010-0008",
                           "from ann.lee@mail.example", "ask Ann.Lee (at) mail (dot) example"])
    assert spans[1] == [(3, 11, 27)] and not spans[2]
    assert spans[4] == [(0, 4, 35)]


def test_found_identifiers_lead_to_new_contexts(spark):
    seeds = [f"please call me at +1 (555) 010-{i:04d} after lunch today" for i in range(20)]
    both = [f"please call me at (555) 020-{i:04d} after lunch today" for i in range(8)]
    again = [f"our office Tel. (555) 020-{i:04d} weekdays only" for i in range(8)]
    spans = _spans(spark, [*seeds, *both, *again, "our office Tel. (555) 030-0001 weekdays only",
                           "parcel number 5550300002 was sent"])
    assert spans[36] == [(3, 16, 30)] and not spans[37]
