"""Names of persons among other capitalised words. All sentences and persons are made up for the test."""

from __future__ import annotations

from kauri.llm import pii

WITH_NAME = {
    "Rajesh Kumar": "Last week Rajesh Kumar called about the invoice.",
    "Priya Sharma": "The flat belongs to our tenant Priya Sharma since May.",
    "Maria Garcia": "Please check Maria Garcia's passport before she leaves.",
    "Olga Petrova": "Olga Petrova was born in a small town.",
    "Kenji Tanaka": "Kind regards,\nKenji Tanaka",
    "John Smith": "Signed: John Smith",
}
WITHOUT_NAME = ["We moved to New York in spring.", "The Grand Hotel was full.", "Read the Annual Report first.", "Monday Morning is a song.",
                "They climbed Mount Everest twice.", "The Security Council met.", "San Francisco lies at the sea.", "Victoria Station is closed."]


def test_names_are_found_and_other_words_left_alone(spark):
    texts = [*WITH_NAME.values(), *WITHOUT_NAME * 25]
    rows = pii.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {texts[r["doc_id"]]: r["text"] for r in rows}
    assert got == {**{t: t.replace(name, "<person>") for name, t in WITH_NAME.items()}, **{t: t for t in WITHOUT_NAME}}
