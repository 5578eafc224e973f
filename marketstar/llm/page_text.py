"""Main text of web pages, by a recurrent labeller of their blocks.

A page is a sequence of text blocks. Each block becomes a vector of its hashed tag path, its
hashed words and a few lengths; a bidirectional LSTM, in numpy, reads the whole sequence and
says of every block whether it belongs to the article. It is trained on pages laid out at
random from named parts (menus, notices, adverts, comments and so on), whose kinds are known.
"""

from __future__ import annotations

import random
import zlib
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketstar.llm.page_blocks import blocks
from marketstar.llm.words import WHITE_SPACE, hashed_words, pieces

PATH_SIZE, WORD_SIZE, N_LENGTHS, HIDDEN = 2048, 256, 5, 24
#: Blocks, padding included, that are labelled at once (about 60 MB).
AT_ONCE = 1 << 15
MAIN, OTHER = "", ""  # private-use marks of training labels

# The parts of a page: tags or names that surround them, and typical words.
PARTS = {
    "menu": (["<nav>", "<div class='menu'>", "<ul id='navigation'>", "<div class='navbar'>", "<div class='breadcrumb'>",
              "<div role='navigation'>"], "Home About Contact News Products Services Blog Login Search More"),
    "header": (["<header>", "<div id='header'>", "<div class='masthead'>", "<div class='site-header'>",
                "<div role='banner'>"], "Welcome Daily Official Site Online Your"),
    "footer": (["<footer>", "<div id='footer'>", "<div class='copyright'>", "<div class='site-footer legal'>",
                "<div role='contentinfo'>"], "© Copyright All rights reserved Terms Privacy Imprint ·"),
    "sidebar": (["<aside>", "<div class='sidebar'>", "<div class='widget'>", "<div class='related'>", "<div id='side'>",
                 "<div class='recommended'>", "<div class='share social'>", "<div role='complementary'>"],
                "Related Popular Most read Tags Archive Share Follow Also"),
    "notice": (["<div class='cookie'>", "<div class='notice'>", "<div id='consent'>", "<div class='newsletter'>",
                "<div class='popup'>", "<div class='alert'>", "<div role='dialog'>", "<div class='modal'>",
                "<div class='cookie-banner'>", "<div class='gdpr'>", "<div class='paywall subscribe'>"],
               "We use cookies Accept Subscribe newsletter Sign up Please"),
    "advert": (["<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='sponsored'>",
                "<div class='promo'>", "<div id='ad-banner'>", "<section class='advertisement'>"],
               "Sponsored Buy now Offer Sale Free"),
    "form": (["<form>", "<form class='search'>", "<form id='login'>", "<fieldset>"],
             "Name Email Message Send Submit Password Search Remember me"),
    "comments": (["<section class='comments'>", "<div id='comments'>", "<div class='comment'>", "<ol class='replies'>",
                  "<ul class='comment-list'>", "<div class='discussion'>", "<section id='responses'>"],
                 "Reply says wrote Comments Great post thanks agree"),
}
ARTICLE = ["<article>", "<main>", "<div class='content'>", "<div class='post'>", "<div class='article-body'>",
           "<div id='main'>", "<div class='entry'>", "<div class='story'>", "<section>", "<div>",
           "<main><article>", "<div role='main'>", "<article class='post'>"]


def _closing(opening: str) -> str:
    return "".join(f"</{t.split()[0].rstrip('>')}>" for t in reversed(opening.split("<")[1:]))


def invented_page(rng: random.Random) -> str:
    """A page for training: each text starts with the mark of its label."""
    letters = "aaeeiioouklmnrstthdgpbvzéüñ"
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(2, 9)))

    def text(mark: str, least: int, most: int, usual: str = "") -> str:
        words = [rng.choice(usual.split()) if usual and rng.random() < 0.3 else word()
                 for _ in range(rng.randint(least, most))]
        return mark + " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])

    def part(kind: str) -> str:
        openings, usual = PARTS[kind]
        opening = rng.choice(openings)
        if kind == "comments":
            inner = "".join(f"<{t}>{text(OTHER, 3, 60, usual)}</{t}>" for t in rng.choices(["p", "li", "div"], k=rng.randint(1, 6)))
        elif kind == "form":
            inner = "".join(f"<p><label>{text(OTHER, 1, 4, usual)}</label><input></p>" for _ in range(rng.randint(1, 4)))
        elif kind in ("menu", "sidebar") and rng.random() < 0.7:
            inner = "<ul>" + "".join(f"<li><a href='/x'>{text(OTHER, 1, 6, usual)}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(text(OTHER, 1, 30, usual))
        return opening + inner + _closing(opening)

    body = [f"<h1>{text(MAIN, 2, 12)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 20])):
        form = rng.choice(["<p>{}</p>"] * 8 + ["<p>{}", "<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>",
                                              "<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>",
                                              "<figure><figcaption>{}</figcaption></figure>", "<ol><li>{}</li></ol>"])
        body.append(form.format(text(MAIN, 1 if "p" not in form else 2, rng.choice([5, 20, 120]))))
    for kind in rng.sample(["advert", "notice", "sidebar", "comments", "form", "menu"], rng.choice([0, 0, 1, 2])):
        body.insert(len(body) if kind == "comments" else rng.randint(0, len(body)), part(kind))
    opening = rng.choice(ARTICLE)
    before = [part(k) for k in ("notice", "header", "menu", "advert", "sidebar", "form") if rng.random() < 0.45]
    after = [part(k) for k in ("comments", "sidebar", "advert", "form", "notice", "menu") if rng.random() < 0.35]
    if rng.random() < 0.8:
        after.append(part("footer"))
    rng.shuffle(before)
    article = [opening + "".join(body) + _closing(opening)] if rng.random() < 0.97 else []
    wrap = rng.choice(["{}", "{}", "<div id='page'>{}</div>", "<div class='wrapper'><div class='container'>{}</div></div>"])
    return "<html><body>" + wrap.replace("{}", "".join(before + article + after)) + "</body></html>"


@lru_cache(1 << 16)
def path_places(path: tuple[str, ...]) -> np.ndarray:
    """The hashed places of a path's tokens; the last tag also counts by itself."""
    last = next((t for t in reversed(path) if t[0] == "<"), "")
    return np.array(sorted({zlib.crc32(t.encode()) % PATH_SIZE for t in (*path, f"last{last}")}))


def vectors(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each block's hashed path, and its hashed words (their mean over the whole text) and lengths."""
    words, bounds = hashed_words(pa.array([t for _, t, _ in found], pa.string()), WHITE_SPACE)
    n = np.diff(bounds)
    rest = np.zeros((len(found), WORD_SIZE + N_LENGTHS), np.float32)
    np.add.at(rest, (np.repeat(np.arange(len(found)), n), (words % np.uint64(WORD_SIZE)).astype(np.int64)), 1)
    rest[:, :WORD_SIZE] /= np.maximum(n, 1)[:, None]
    chars = np.array([len(t) for _, t, _ in found])
    rest[:, WORD_SIZE:] = np.stack([np.log1p(n) / 4, np.log1p(chars) / 6, np.array([l for *_, l in found]) / np.maximum(chars, 1),
                                    n > 15, np.array([t[-1] in ".!?…" for _, t, _ in found])], axis=1)
    return [path_places(p) for p, *_ in found], rest


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over blocks with a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = {}
        for d in "fb":  # forwards, backwards
            self.w |= {f"path_{d}": np.zeros((PATH_SIZE, 4 * HIDDEN)),
                       f"rest_{d}": rng.normal(0, 0.1, (WORD_SIZE + N_LENGTHS, 4 * HIDDEN)),
                       f"state_{d}": rng.normal(0, 0.15, (HIDDEN, 4 * HIDDEN)),
                       f"bias_{d}": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN), f"out_{d}": rng.normal(0, 0.3, HIDDEN)}
        self.w["out"] = np.zeros(1)
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def inputs(self, paths: list[np.ndarray], rest: np.ndarray, d: str) -> np.ndarray:
        # Most blocks share their path with others.
        own = {id(p): p for p in paths}
        at = {k: i for i, k in enumerate(own)}
        summed = np.stack([self.w[f"path_{d}"][p].sum(axis=0) for p in own.values()])
        return summed[[at[id(p)] for p in paths]] + rest @ self.w[f"rest_{d}"] + self.w[f"bias_{d}"]

    def states(self, z: np.ndarray, d: str, keep: list | None = None, begin: tuple | None = None) -> tuple[np.ndarray, tuple]:
        """Hidden states for inputs of shape (steps, pages, gates), and where the last step left
        off, from which the next steps can `begin`."""
        h, c = begin or (np.zeros((z.shape[1], HIDDEN), np.float32),) * 2
        out = np.empty((*z.shape[:2], HIDDEN), np.float32)
        for t in range(len(z)):
            a = z[t] + h @ self.w[f"state_{d}"]
            i, f, o = (_sigmoid(a[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(a[:, 3 * HIDDEN:])
            before, last = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep is not None:
                keep.append((i, f, o, g, before, c, last))
        return out, (h, c)

    def _places(self, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """For each direction, the flat place (step, page) of every block; pages fill from step 0."""
        page = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return {"f": step * len(sizes) + page, "b": (sizes[page] - 1 - step) * len(sizes) + page}

    def scores(self, paths: list[np.ndarray], rest: np.ndarray, sizes: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """The log-odds of every block, for pages of `sizes` blocks one after the other."""
        out = np.full(len(paths), self.w["out"][0])
        for d, at in self._places(sizes).items():
            z = np.zeros((sizes.max() * len(sizes), 4 * HIDDEN), np.float32)
            z[at] = self.inputs(paths, rest, d)
            steps: list | None = None if kept is None else []
            h = self.states(z.reshape(sizes.max(), len(sizes), -1), d, steps)[0].reshape(-1, HIDDEN)[at]
            out = out + h @ self.w[f"out_{d}"]
            if kept is not None:
                kept[d] = (at, steps, h)
        return out

    def long_scores(self, found: list[tuple[tuple[str, ...], str, int]], at_once: int = AT_ONCE) -> np.ndarray:
        """The log-odds of every block of one page, read in stretches of `at_once` blocks."""
        out = np.full(len(found), self.w["out"][0])
        for d, way in (("f", 1), ("b", -1)):
            reached = None
            for a in range(0, len(found), at_once)[::way]:
                z = self.inputs(*vectors(found[a:a + at_once]), d)[::way, None]
                h, reached = self.states(z, d, begin=reached)
                out[a:a + at_once] += h[::way, 0] @ self.w[f"out_{d}"]
        return out

    def slopes(self, paths: list[np.ndarray], rest: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The mean log loss's gradient, back through time."""
        kept: dict = {}
        error = ((_sigmoid(self.scores(paths, rest, sizes, kept)) - labels) / len(labels)).astype(np.float32)
        found = {"out": np.array([error.sum()])}
        for d, (at, steps, h) in kept.items():
            found[f"out_{d}"] = h.T @ error
            outer = np.zeros((len(steps) * len(sizes), HIDDEN), np.float32)
            outer[at] = error[:, None] * self.w[f"out_{d}"]
            outer = outer.reshape(len(steps), len(sizes), HIDDEN)
            dz = np.empty((len(steps), len(sizes), 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(sizes), HIDDEN), np.float32)
            of_state = np.zeros_like(self.w[f"state_{d}"])
            for t in reversed(range(len(steps))):
                i, f, o, g, before, c, last = steps[t]
                dh, squashed = dh + outer[t], np.tanh(c)
                dc = dc + dh * o * (1 - squashed ** 2)
                dz[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                        dc * i * (1 - g ** 2)], axis=1)
                of_state += last.T @ dz[t]
                dh, dc = dz[t] @ self.w[f"state_{d}"].T, dc * f
            own = dz.reshape(-1, 4 * HIDDEN)[at]
            of_path = np.zeros_like(self.w[f"path_{d}"])
            np.add.at(of_path, np.concatenate(paths), np.repeat(own, [len(p) for p in paths], axis=0))
            found |= {f"state_{d}": of_state, f"rest_{d}": rest.T @ own, f"bias_{d}": own.sum(axis=0), f"path_{d}": of_path}
        return found


@cache
def train(n_pages: int = 4000, rounds: int = 4, at_once: int = 50, seed: int = 1) -> BlockLabeller:
    """Train a labeller on invented pages with Adam; needs no input. The same
    arguments give the same model, which a process trains once."""
    rng = random.Random(seed)
    model = BlockLabeller(seed)
    pages = []
    for _ in range(n_pages):
        found = list(blocks(invented_page(rng)))
        labels = [t[0] == MAIN for _, t, _ in found]
        if found:
            pages.append(([(p, t.lstrip(MAIN + OTHER) or "x", l) for p, t, l in found], labels))
    pages.sort(key=lambda p: len(p[1]))  # alike lengths together
    groups = [pages[i:i + at_once] for i in range(0, len(pages), at_once)]
    groups = [(*vectors([b for p, _ in g for b in p]), np.array([len(l) for _, l in g]),
               np.array([x for _, l in g for x in l], np.float32)) for g in groups]
    mean = {k: np.zeros_like(v) for k, v in model.w.items()}
    square = {k: np.zeros_like(v) for k, v in model.w.items()}
    n = 0
    for r in range(rounds):
        rng.shuffle(groups)
        for group in groups:
            n += 1
            for k, g in model.slopes(*group).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step = (0.02 / (1 + r)) * (mean[k] / (1 - 0.9 ** n)) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-7)
                model.w[k] = (model.w[k] - step).astype(np.float32)
    return model


def main_texts(model: BlockLabeller, pages: list[str | None]) -> list[str]:
    """The article of each page: its blocks in order, joined by one space; empty if none."""
    out = [""] * len(pages)
    found = [(i, b) for i, page in enumerate(pages) if (b := list(blocks(page or "")))]
    found.sort(key=lambda x: len(x[1]))
    while found:
        # Of pages alike in length, as many as fit when all are padded to the longest.
        n = next((k for k in range(1, min(128, len(found))) if (k + 1) * len(found[k][1]) > AT_ONCE), min(128, len(found)))
        group, found = found[:n], found[n:]
        sizes = np.array([len(b) for _, b in group])
        if n == 1:
            scores = model.long_scores(group[0][1])
        else:
            scores = model.scores(*vectors([b for _, own in group for b in own]), sizes)
        for (i, own), end, size in zip(group, np.cumsum(sizes), sizes):
            out[i] = " ".join(t for (_, t, _), x in zip(own, scores[end - size:end]) if x > 0)
    return out


def extract(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """page_id, url and the main text of every page.

    Null and empty pages have an empty text, as have pages without an article. Character
    references are decoded and white space within a block becomes one space; nothing is cut.
    Other columns are not read.
    """
    model = model or train()

    def run(batches):
        for batch in pieces(batches, 2, 2 << 20):
            texts = main_texts(model, batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
