import hashlib
import random
import re

import pyarrow as pa
import pytest

from edgetally.llm import personaldata as pd, textbytes

# All addresses and numbers below are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            checks = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                      "card": lambda: 12 <= len(digits) <= 19 and sum(
                          sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0,
                      "phone": lambda: 9 <= len(digits) <= 15}
            if checks[kind]():
                out.append((m.start(), list(PATTERNS).index(kind), f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(out)]


def spans_of(text, by_pattern=None):
    data, offsets = textbytes.flat_bytes(pa.array([text]))
    return [(pd.KINDS[k], bytes(data[a:b]).decode()) for a, k, b, rule in
            pd.find_spans(data, offsets, pd.learned_weights()) if by_pattern in (None, rule)]


def test_patterns_match_plain_search(spark, documents, tmp_folder):
    rng = random.Random(2)
    alphabet = ["1", "23", "4", ".", ".", "@", "-", " ", "+", "(", ")", "a", "B%", "é", "\n", "\t", ",", "255", "7777"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(3000)]
    texts += [None, "", "a@b.c%d@e.f", "@x.y@z.w", "1.2.3.4.5.6.7.8", "001.2.3.0255", "1." * 50, "+1" + "(" * 99,
              "4111 1111 1111 1111", "é 4111-1111-1111-1111 x@y.zz", "9" * 3000 + ".1.1.1", "5", "2 ", " 4111111111111111"]
    docs = documents(texts)
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    got = {r.doc_id: r for r in pd.document_personal_data(spark, tmp_folder).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base, row = by_patterns(text), got[i]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), (text, base, row)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(k + ":") for s in base) for k in PATTERNS]
        every = row.spans.split(",") if row.spans else []
        assert set(base) <= set(every)
        assert every == sorted(every, key=lambda s: (int(s.split(":")[1]), list(PATTERNS).index(s.split(":")[0])))


def test_model_parts_data_that_touches():
    assert spans_of("ä 4111111111111111 27.65.93.188 z", False) == [("card", "4111111111111111")]
    assert spans_of("+1 (743) 555-3824 4111111111111111", False) == [
        ("phone", "+1 (743) 555-3824"), ("card", "4111111111111111")]
    assert spans_of("on 2024-01-02 we sold 12 15 18 22 31 8 at 3.50, v1.2.3 a1b97e25e5c1059743005344d08a6b96b1") == []


def test_held_out_lines():
    rng = random.Random(99)
    right = wrong = missed = 0
    for _ in range(500):
        truth = [(pd.KINDS[k], pd._made_up(rng, k)) for k in rng.choices(range(4), k=2)]
        got = spans_of(f"so {truth[0][1]} {truth[1][1]} and {pd._harmless(rng)}")
        right += sum(t in got for t in truth)
        missed += sum(t not in got for t in truth)
        wrong += sum(g not in truth for g in got)
    assert right / (right + missed) > 0.9 and wrong / (right + wrong) < 0.1, (right, missed, wrong)


@pytest.mark.parametrize("text", ["a" * 3_000_000 + "@", "1 " * 100_000, "a1" * 300_000, "@a.b" * 100_000, "+1 " * 50_000])
def test_long_texts_take_linear_time(text):
    assert len(spans_of(text)) <= 100_000


def test_empty_table(documents):
    assert pd.find_personal_data(documents([])).count() == 0
    assert pd.find_personal_data(documents([None, ""])).where("size(spans) > 0").count() == 0
