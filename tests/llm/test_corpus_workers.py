"""Functions sent to executors must load and run where the package is not installed."""

import subprocess
import sys

from pyspark import cloudpickle

from planwright.llm.byte_pair_encoding import encode_column, load_model
from planwright.llm.decontamination import BenchmarkIndex
from planwright.llm.html_extraction import main_text, train_field
from planwright.llm.language_id import Judge, LanguageModel
from planwright.llm.lexical_search import terms
from planwright.llm.license_scan import find_notices
from planwright.llm.reply_trees import format_turns, read_turns
from planwright.llm.simhash_dedup import link_groups, simhash
from planwright.llm.spelling_variants import _search_groups
from planwright.llm.toxicity import ExampleIndex, Features

CALL = """
import pickle, sys
assert not any("planwright" in path for path in sys.path)
functions, (page, field) = pickle.load(sys.stdin.buffer)
print(functions[0](page, field))
"""


def test_functions_load_and_run_without_the_package(tmp_path):
    page = f"<nav><a>Menu</a></nav><article><p class='body'>{'A long sentence of the article. ' * 9}</p></article>"
    field = train_field(60)
    functions = [
        main_text, encode_column, load_model, BenchmarkIndex, Judge, LanguageModel, terms, find_notices, format_turns,
        read_turns, link_groups, simhash, _search_groups, ExampleIndex, Features,
    ]
    sent = cloudpickle.dumps((functions, (page, field)))
    run = subprocess.run([sys.executable, "-c", CALL], input=sent, capture_output=True, cwd=tmp_path, env={})
    assert run.returncode == 0, run.stderr.decode()[-500:]
    assert run.stdout.decode().strip() == main_text(page, field).strip()
