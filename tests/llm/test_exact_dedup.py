import hashlib
from collections import defaultdict

from kardia.llm.exact_dedup import WHITE_SPACE, exact_duplicates
from tests.llm.helpers import documents, odd_documents, sentences


def plain(text):
    return (text or "").translate({ord(c): None for c in WHITE_SPACE})


def check(df):
    source = df.collect()
    groups = defaultdict(list)
    for r in source:
        groups[plain(r.text)].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    expected = sorted(
        (str(row[2]), str(min(g)[2]), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for row in g
    )
    found = exact_duplicates(df).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    kept = defaultdict(int)
    for r in found:
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) <= {1} and len(kept) == len(groups)


def test_groups_equal_a_direct_comparison(spark):
    base = sentences(1, 12, words=900)  # longer than the first two runs of bytes
    late = [t[:-1] + "x" for t in base]  # same length, other last byte
    spaced = [t.replace(" ", " \n\t") for t in base[:6]]
    check(documents(spark, base + late + spaced + base[:3] * 5 + ["a b", "ab", "a", "", " "]))


def test_null_repeated_and_long_rows(spark):
    check(odd_documents(spark))


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
