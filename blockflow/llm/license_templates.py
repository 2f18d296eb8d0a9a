"""Licence wording in documents, matched by templates with optional and replaceable regions.

A template is plain wording with two kinds of markup: `[...]` may be missing, and `{n}` stands for
up to n words of any kind. All templates are compiled into one automaton over words. It starts
wherever a template's first word stands, and accepts a place only if every mandatory word follows
exactly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockflow.llm import text_arrays


class Template(NamedTuple):
    name: str
    label: str
    wording: str


# Short references that name a licence.
REFERENCES = (
    Template("mit-reference", "mit", "under the mit license"),
    Template("apache-reference", "apache-2", "apache license version 2"),
    Template("cc-reference", "cc-by-nc", "cc by nc"),
)
# Wording of the licences' own notices.
NOTICES = (
    Template("gpl-reference", "gpl", "gnu [lesser] general public license [as published by the free software "
                                     "foundation] [either] version {1}"),
    Template("mit-grant", "mit", "permission is hereby granted free of charge to any person obtaining a copy of "
                                 "this software and associated documentation files"),
    Template("bsd-grant", "bsd", "redistribution and use in source and binary forms with or without modification "
                                 "are permitted [subject to the limitations in the disclaimer below] provided that "
                                 "the following conditions are met"),
    Template("apache-notice", "apache-2", "licensed under the apache license version 2 0 [the license] you may not "
                                          "use this file except in compliance with the license"),
    Template("mpl-notice", "mpl-2", "subject to the terms of the mozilla public license {2} 2 0"),
    Template("isc-grant", "isc", "permission to use copy modify and [or] distribute this software for any purpose "
                                 "with or without fee is hereby granted"),
    Template("cc-notice", "cc-by-nc", "creative commons attribution non commercial"),
    Template("cc-notice-joined", "cc-by-nc", "creative commons attribution noncommercial"),
    Template("unlicense", "unlicense", "free and unencumbered software released into the public domain"),
)

_WORD_BYTES = text_arrays.alphanumeric_words()
_PLACE = pa.struct([("template", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_SCAN = pa.struct([("n_words", pa.int64()), ("places", pa.list_(_PLACE))])
_SCAN_TYPE = "struct<n_words:long,places:array<struct<template:string,label:string,start:long,end:long>>>"


class TemplateAutomaton:
    """Accepts the wording of any template; words are given by their hashes."""

    def __init__(self, templates: tuple[Template, ...]) -> None:
        self._next: list[dict[int, int]] = []
        self._any: list[int | None] = []
        self._skips: list[list[int]] = []
        self._accepts: dict[int, Template] = {}
        starts = []
        for template in templates:
            starts.append(self._state())
            self._accepts[self._add(starts[-1], template.wording)] = template
        self._steps: dict[tuple[frozenset, int], frozenset] = {}
        self._start = self._closure(starts)
        self.first_words = np.array([w for state in self._start for w in self._next[state]], dtype=np.uint64)

    def places(self, hashes: np.ndarray, start: int, end: int) -> dict[Template, int]:
        """The templates whose wording begins at `start`, each with where its longest match ends."""
        found: dict[Template, int] = {}
        states, at = self._start, start
        while states and at < end:
            states = self._step(states, int(hashes[at]))
            at += 1
            for state in states:
                if state in self._accepts:
                    found[self._accepts[state]] = at
        return found

    def _state(self) -> int:
        self._next.append({})
        self._any.append(None)
        self._skips.append([])
        return len(self._next) - 1

    def _add(self, state: int, wording: str) -> int:
        opened = []
        for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", wording):
            if token == "[":
                opened.append(state)
            elif token == "]":
                self._skips[opened.pop()].append(state)
            elif token[0] == "{":
                region = [state]
                for _ in range(int(token[1:-1])):
                    self._any[region[-1]] = self._state()
                    region.append(self._any[region[-1]])
                state = self._state()
                for skipped in region:
                    self._skips[skipped].append(state)
            else:
                following = self._state()
                self._next[state][_word_hash(token)] = following
                state = following
        return state

    def _step(self, states: frozenset, word: int) -> frozenset:
        known = self._steps.get((states, word))
        if known is None:
            reached = [self._next[s][word] for s in states if word in self._next[s]]
            reached += [self._any[s] for s in states if self._any[s] is not None]
            known = self._closure(reached)
            if len(self._steps) < 100_000:
                self._steps[states, word] = known
        return known

    def _closure(self, states: list[int]) -> frozenset:
        reached, waiting = set(states), list(states)
        while waiting:
            for state in self._skips[waiting.pop()]:
                if state not in reached:
                    reached.add(state)
                    waiting.append(state)
        return frozenset(reached)


def license_places(text: Column, templates: tuple[Template, ...] = REFERENCES + NOTICES) -> Column:
    """For each text its number of words and the places (template, label, start, end) of licence wording.

    Words are runs of digits, letters and anything beyond ASCII; A-Z read as a-z. Places count words
    from 0, the end exclusive, and one template has at most one place per start, its longest. Null,
    empty and wordless texts have no places. Texts are read whole.
    """
    @F.arrow_udf(_SCAN_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(templates)
        for texts in batches:
            rows = []
            for _, data, offsets in text_arrays.slices(texts):
                rows += _scan_slice(automaton, data, offsets)
            yield pa.array(rows, _SCAN)

    return scan(text)


def _scan_slice(automaton: TemplateAutomaton, data: np.ndarray, offsets: np.ndarray) -> list[dict]:
    words = text_arrays.find_words(data, offsets, _WORD_BYTES)
    hashes = text_arrays.hash_words(words)
    rows = [{"n_words": int(n), "places": []} for n in words.counts]
    for at in np.flatnonzero(np.isin(hashes, automaton.first_words)).tolist():
        text = int(np.searchsorted(words.bounds, at, side="right")) - 1
        first, last = int(words.bounds[text]), int(words.bounds[text + 1])
        for template, end in automaton.places(hashes, at, last).items():
            rows[text]["places"].append({"template": template.name, "label": template.label,
                                         "start": at - first, "end": end - first})
    return rows


@functools.lru_cache(maxsize=4)
def _automaton(templates: tuple[Template, ...]) -> TemplateAutomaton:
    return TemplateAutomaton(templates)


@functools.lru_cache(maxsize=None)
def _word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(text_arrays.hash_words(text_arrays.Words(data, np.array([0]), np.array([len(data)]), np.array([0, 1])))[0])
