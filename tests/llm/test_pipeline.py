import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


# Documents, an address and a benchmark passage made up for the test. Texts of low quality shout.
def test_known_documents_come_out_packed(spark, documents, tables):
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    good = [" ".join(words(rng.randrange(20, 200))) for _ in range(240)]
    bad = [" ".join(w.upper() + "!!" for w in words(rng.randrange(20, 200))) for _ in range(80)]
    passage = " ".join(words(40))
    texts = [*good, *bad, good[0], good[1].replace(" ", "  "), f"{passage} {good[2][:50]}", f"{good[3]} ann@mail.example {good[4]}", " ".join(words(60_000))]
    docs = documents(texts).withColumn("meta.key", F.lit(1))
    labels = [(i, int(i < 240), 0) for i in range(320)]
    folder = tables(
        documents=docs,
        labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        benchmark=spark.createDataFrame([("item", passage)], "item_id string, text string"),
    )
    pieces = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    found = {i: decode([t for _, ids in sorted(own) for t in ids][:-1]) for i, own in pieces.items()}
    assert found == {**dict(enumerate(good)), 323: f"{good[3]} [EMAIL] {good[4]}", 324: texts[324]}
