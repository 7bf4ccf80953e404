"""Fill-in-the-middle examples against a text-by-text restatement."""

import hashlib
import re

import pytest

from eddy.llm.fill_middle import Markers, example_digests, fill_in_middle, restore_texts

#: Made up for the test: no text, line ends alone, markers, near-markers at cuts, wide characters, a repeated row.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "a\nb\nc\n", "é\n漢字 🙂\n\nx", "has <M> inside\nb", "<\nS>\n<P\n>",
         "P><\n<S\nM>", "\r\nx\r", "long\n" * 5000, "w" * 70000]
ROWS = [(k, TEXTS[k % len(TEXTS)]) for k in range(len(TEXTS) * 12)] + [(5, "a\nb\nc"), (-3, "a\nb"), (1 << 60, "a\nb\nc\nd")]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def example(doc_id, text):
    """The rule for one text: form, prefix, middle and output."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(digest(f"7:{doc_id}")[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, output string").repartition(3)


def test_examples_equal_the_rule_and_lead_back(docs):
    want = sorted((i, *example(i, t), t or "") for i, t in ROWS)
    got = restore_texts(fill_in_middle(docs)).select(
        "doc_id", "lines", "form", "prefix_chars", "middle_chars", "output", "restored").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[5])) == sorted(want, key=lambda r: (r[0], r[5]))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_digests(docs):
    got = sorted(tuple(r) for r in example_digests(docs).select("doc_id", "output_sha256", "restored_sha256").collect())
    assert got == sorted((i, digest(example(i, t)[4]), digest(t or "")) for i, t in ROWS)
    assert example_digests(docs.limit(0)).count() == 0


def test_part_of_the_texts_can_stay(docs):
    forms = [r.form for r in fill_in_middle(docs, rate=50, spm_rate=0, markers=Markers("[pre]", "[suf]", "[mid]")).collect()]
    assert 0.3 < forms.count("psm") / len(forms) < 0.6 and "spm" not in forms


def test_markers_that_could_be_mistaken_are_refused(docs):
    for markers in (Markers("aba"), Markers("<P>", "<P>"), Markers(""), Markers("<P>", ">S", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)
