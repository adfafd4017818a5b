"""Executors need not have the package: only the driver's own process can import it here."""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from tessera.session import build_session
from tessera.llm import decontaminate, line_dedup, periodic_runs, phrases, piece_ids, token_ids

spark = build_session("local[2]", shuffle_partitions=2)

def missing(batches):
    import importlib.util
    for batch in batches:
        assert importlib.util.find_spec("tessera") is None
        yield batch

text = " ".join("word%d" % (i % 17) for i in range(60))
docs = spark.createDataFrame([(1, text, "en"), (2, text + " x", "en")], "doc_id long, text string, lang string")
assert docs.mapInArrow(missing, docs.schema).count() == 2
items = spark.createDataFrame([("a", text)], "item_id string, text string")
assert decontaminate.benchmark_hits(docs, items, ["doc_id"]).where("size(items) = 1").count() == 2
ids = token_ids.encode_texts(docs, token_ids.vocabulary_path(), ["doc_id"])
assert token_ids.decode_ids(ids, token_ids.vocabulary_path(), ["doc_id"]).count() == 2
pieces = piece_ids.encode_pieces(docs, piece_ids.model_path(), ["doc_id"])
assert piece_ids.decode_pieces(pieces, piece_ids.model_path(), ["doc_id"]).where("length(decoded) > 99").count() == 2
assert periodic_runs.text_runs(docs, ["doc_id"]).count() == 2
assert phrases.phrase_counts(docs, least=3).count() > 17
assert line_dedup.dedup_lines(docs).count() == 1
print("all ran")
"""


def test_operators_run_where_workers_lack_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = tmp_path / "job.py"
    script.write_text(textwrap.dedent(SCRIPT.format(root=ROOT)))
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
