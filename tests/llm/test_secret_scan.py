"""Tests for grammar inference and secret scanning. All credentials here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import string

import pytest

from tapledger.llm import queries
from tapledger.llm.automata import Automaton
from tests.llm.corpus import documents

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def make_fake_secret(seed: object, alphabet: str, length: int, prefix: str = "") -> str:
    return prefix + "".join(random.Random(str(seed)).choices(alphabet, k=length))


def test_state_merging_infers_prefix_and_loop():
    automaton = Automaton.infer(make_fake_secret(n, HEX, 32, "zq_") for n in range(300))
    assert len(automaton.moves) <= 40
    assert automaton.bits(make_fake_secret("unseen", HEX, 32, "zq_")) == pytest.approx(
        32 * 4, abs=10
    )
    assert automaton.bits(make_fake_secret("unseen", HEX, 32, "qz_")) > 32 * 4 + 20
    assert automaton.bits(make_fake_secret("unseen", HEX, 32, "zq-")) == math.inf
