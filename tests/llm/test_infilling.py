"""Fill-in-the-middle examples against a plain version that loops over the units of a text."""

import hashlib
import re

import pytest

from recordweave.llm import infilling

# Made-up texts: blank ends, unusual white space, marks, one very long text.
TEXTS = ["", None, " ", "one", " two words \n", "a\x0bb\x1cc d  \te", "has <S> in it", "x<" * 40 + " <M", "éß 😀 漢字 " * 50, "long text " * 300_000]
SCHEMA = "doc_id long, text string, n int, form string, output string"


def plain_version(doc_id, text, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, suffix_first", [(50, 80), (100, 50), (0, 50)])
def test_equal_to_a_loop_over_units(spark, percent, suffix_first):
    rows = [(i, t) for i, t in enumerate(TEXTS * 4)] + [(None, "no id here"), (3, "one"), (3, "one")]
    docs = spark.createDataFrame([(*r, -1, "x", "y") for r in rows], SCHEMA)
    made = infilling.infilling_examples(docs, percent, suffix_first)
    made = made.withColumn("restored", infilling.restored(made["output"], made["form"])).collect()
    key = lambda r: (str(r[0]), r[1], r[5])
    assert sorted((tuple(r[:6]) for r in made), key=key) == sorted(((i, *plain_version(i, t, percent, suffix_first)) for i, t in rows), key=key)
    assert sorted(r.restored for r in made) == sorted(t or "" for _, t in rows)


def test_no_rows(spark):
    assert infilling.infilling_examples(spark.createDataFrame([], SCHEMA)).count() == 0
