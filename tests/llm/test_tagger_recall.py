"""How much personal data is found in sentences labelled by hand, beyond the spellings the patterns know."""

import pytest

from logspan.llm.personal_data import KINDS, all_spans, train_tagger

# Made up for the test: names, addresses and numbers belong to nobody. Personal data is in braces, with its kind.
LABELLED = """
Please write to {email|maria.lopez at example dot com} before Friday.
Contact: {email|jonas(at)beispiel.de} or come by in the morning.
The editor, {email|k_brown[at]letters.org}, answers every note.
You can reach me under {email|peter @ mailhost.net} all week.
Send the form to {email|office@northgate-school.org} and wait.
My new address is {email|anna dot berg at posthaus dot de} from now on.
Reports go to {email|helpdesk at rivertown dot org} as always.
Call the front desk at {phone|(212) 555-0147} after nine.
Her number is {phone|415-555-0132}, but she rarely answers.
Fax: {phone|303.555.0178} for signed copies only.
Dial {phone|+44 20 7946 0958} from abroad.
Our workshop, {phone|030/55501234}, opens at eight.
If lost, ring {phone|0049 170 5550123} and ask for the owner.
The order was paid with {card|4111-1111-1111-1111} last month.
Card {card|5500.0000.0000.0004} was declined twice.
She read out {card|4111 1111 1111 1111} over the line.
The request came from {ip|192.168.14.7} at midnight.
Server {ip|10.20.30.40} did not answer the probe.
""".strip().splitlines()

PLAIN = """
The meeting on 2024-03-15 moved to room 214, at 9:30 sharp.
Version 2.14.3 fixed 128 of the 301 open questions.
We looked at the dot on the map and drove 45 miles north.
In 1998 the town had 12,450 people and 3 schools.
The point is clear at last, said the judge in 2007.
""".strip().splitlines()


def _unmarked(line: str) -> tuple[str, str, int, int]:
    before, rest = line.split("{")
    marked, after = rest.split("}")
    kind, value = marked.split("|")
    return before + value + after, kind, len(before), len(before) + len(value)


@pytest.fixture(scope="module")
def tagger():
    return train_tagger()


def test_recall_over_spans(tagger):
    lines = [_unmarked(line) for line in LABELLED]
    found = all_spans([text for text, *_ in lines], tagger)
    missed = []
    for (text, kind, start, end), (_, spans) in zip(lines, found, strict=True):
        held = sum(max(0, min(end, s.end) - max(start, s.start)) for s in spans if KINDS[s.kind] == kind)
        if 2 * held < end - start:
            missed.append((text, [(str(s), text[s.start : s.end]) for s in spans]))
    assert len(missed) <= 0.1 * len(lines), missed


def test_plain_numbers_are_left_alone(tagger):
    assert sum(len(spans) for _, spans in all_spans(PLAIN, tagger)) == 0


def test_spans_do_not_depend_on_the_text_around(tagger):
    """A long text is read in windows that overlap; each line's spans are those it has on its own."""
    lines = [_unmarked(line) for line in LABELLED] * 20
    filler = "x" * 100 + "\n"
    text = filler.join(line + "\n" for line, *_ in lines)
    (_, spans), = all_spans([text], tagger)
    alone = sum(len(spans) for _, spans in all_spans([line for line, *_ in lines], tagger))
    assert abs(len(spans) - alone) <= 0.1 * alone


def test_addresses_without_digits_or_signs_are_found(tagger):
    text = "We met in spring. " * 40 + "Please ask jane at example.com for it."  # made up for the test
    start = text.index("jane")
    (_, spans), = all_spans([text], tagger)
    assert [str(s) for s in spans] == [f"email:{start}:{start + len('jane at example.com')}"]
