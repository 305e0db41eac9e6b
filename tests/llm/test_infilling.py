import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from order_insights.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _texts():
    """Texts made up for the test: odd ones, long ones, and ones that share passages."""
    r = random.Random(3)
    passage = "".join(r.choice("abc é日🙂  \n\t") for _ in range(4000))
    odd = ["", " ", "a", " a", "a ", "\n\n", "a b", "é 日 🙂 ", "see <P> here", "<S>", "a<", "x" * 5000, " " * 5000, "a b  c", "\0 \x1c"]
    return [*odd, None, passage, "own start " + passage, passage + passage, *("".join(r.choice("ab é \n<>PSM") for _ in range(r.randint(1, 60))) for _ in range(200))]


def _plain(doc_id, text):
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    n = len(ends) - 1
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_forms_equal_plain_cuts_and_restore_the_text(spark):
    rows = [(k, t, 1, "x") for k, t in enumerate(_texts())] + [(None, "no id at all", 2, "y"), (3, " a", 3, "z"), (3, " a", 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int, form string")
    out = infilling.fill_in_middle(docs)
    back = out.withColumn("text", infilling.restored(F.col("output"), F.col("form"))).collect()
    got = sorted((tuple(r) for r in back), key=str)
    assert got == sorted(((i, *_plain(i, t or ""), t or "") for i, t, *_ in rows), key=str)
    assert {r.form for r in back} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_equal_passages_share_chunks():
    r = random.Random(4)
    passage = "".join(r.choice("abcdefgh ") for _ in range(20_000))
    counter = infilling.UnitCounter()
    counter.texts(pa.array([passage]), [(0, 0)])
    before = len(counter._known)
    counter.texts(pa.array(["another start " + passage]), [(0, 0)])
    assert before > 20 and len(counter._known) <= before + 2


def test_memory_is_bounded():
    counter = infilling.UnitCounter(keep_bytes=10_000)
    texts = _texts() * 2
    found = counter.texts(pa.array(texts), [(7, 3)] * len(texts))
    assert [f[0] for f in found] == [len(UNIT.findall(t or "")) for t in texts]
    assert counter._held < 30_000
