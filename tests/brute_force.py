"""Plain-Python reference searches used by the tests."""

from __future__ import annotations


def jaccard(a: str, b: str) -> float:
    sa, sb = set(a), set(b)
    u = len(sa | sb)
    return 0.0 if u == 0 else 1.0 - len(sa & sb) / u


def nearest(left: list[tuple[str, str]], right: list[tuple[str, str, str | None]]):
    """All-pairs nearest pair with the library's tie-break: score, key (nulls last), names."""
    out = {}
    for ld, lm in left:
        best = None
        for rd, rm, key in right:
            s = (jaccard(ld, rd) + jaccard(lm, rm)) / 2
            k = (round(s, 12), key is None, key or "", rd, rm)
            if best is None or k < best[0]:
                best = (k, rd, rm, s)
        out[(ld, lm)] = (best[1], best[2], best[3])
    return out
