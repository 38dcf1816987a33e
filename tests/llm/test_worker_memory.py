"""Tests for Python worker state caching and memory usage. The insult is synthetic test data."""

import subprocess
import sys
import tracemalloc
import weakref
from pathlib import Path

import numpy as np
import pyarrow as pa

from screenlens.llm.labelled import Sample
from screenlens.llm.string_kernel import SubsequenceKernel
from screenlens.llm.toxicity import fit_toxicity_model
from screenlens.llm.worker_memory import kept_between_tasks
from tests.llm.documents import prose

# Keep the last array alive to pin the top of the heap, as a trained model would.
RELEASE_MEMORY_SCRIPT = """
import numpy as np
from screenlens.llm.worker_memory import release_freed_memory

def resident():
    return int(open("/proc/self/status").read().split("RssAnon:")[1].split()[0]) >> 10

before = resident()
last = [np.ones(8192) for _ in range(1600)][-1]
release_freed_memory()
print(resident() - before)
"""


def test_state_is_cached_until_evicted_by_another_operator():
    state_ref = weakref.ref(kept_between_tasks(np.zeros, 8))
    assert kept_between_tasks(np.zeros, 8) is state_ref()
    assert kept_between_tasks(np.ones, 8).sum() == 8
    assert state_ref() is None


def test_freed_array_memory_is_released_to_os():
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", RELEASE_MEMORY_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(retained_mb) < 20


def test_toxicity_training_memory_is_bounded_when_landmarks_share_one_insult():
    labels = np.arange(240) % 2
    texts = [
        prose(400, seed).replace(".", " blockhead." if is_toxic else ".")
        for seed, is_toxic in enumerate(labels)
    ]
    sample = Sample(pa.array(texts), labels, np.ones(len(labels)))
    tracemalloc.start()
    try:
        model = fit_toxicity_model(sample, 512, SubsequenceKernel())
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ((model.scores(sample.texts) >= 0.5) == labels).all()
    assert peak_bytes < 150 << 20
