"""Choosing the best of very many: exact, and without keeping or sorting all of them."""

from __future__ import annotations

import time
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from movielake.streaming import retries


def test_the_queue_takes_little_time_for_each_id():
    started = time.process_time()
    for i in range(1500):
        kept = []
        state = SimpleNamespace(exists=False, update=kept.append)
        arrived = pd.DataFrame({"us": [5, 9], "http_status": [500, 200]})
        (entries,) = retries._update((i,), iter([arrived]), state, False)
        assert entries.to_numpy().tolist() == [[i, 5, 500, 1, 9, 200, False, 9], [i, 9, 200, 0, None, None, False, 9]]
        assert kept == [([5, 9], [500, 200], 0)]
    assert time.process_time() - started < 5
