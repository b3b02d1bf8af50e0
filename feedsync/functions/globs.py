"""Glob patterns translated to anchored Java regular expressions.

Two dialects are in use when choosing files to publish:

* include patterns match path segments one for one against the *last* segments of a
  relative path ('*' and '?' stay within a segment, a '**' segment spans any number of
  whole segments);
* exclude patterns match a whole string (basename or relative path) and '*' crosses '/'.

Character classes stay within a segment in include patterns.  Matching runs in the JVM with ``rlike``.
"""

from __future__ import annotations

import re


def _literal(ch: str) -> str:
    """A character inside a class."""
    return ch if ch.isalnum() else "\\" + ch if ch.isascii() else ch


def _class_regex(pattern: str, i: int) -> tuple[str | None, int]:
    """Translate a '[...]' class starting at pattern[i] == '['; None when unterminated."""
    j = i + 1
    if j < len(pattern) and pattern[j] == "!":
        j += 1
    if j < len(pattern) and pattern[j] == "]":
        j += 1
    while j < len(pattern) and pattern[j] != "]":
        j += 1
    if j >= len(pattern):
        return None, i + 1
    body = pattern[i + 1 : j]
    negate = body[:1] == "!"
    if negate:
        body = body[1:]
    parts, k = [], 0
    while k < len(body):
        if body[k + 1 : k + 2] == "-" and k + 2 < len(body):
            if body[k] <= body[k + 2]:  # a reversed range holds no character
                parts.append(_literal(body[k]) + "-" + _literal(body[k + 2]))
            k += 3
        else:
            parts.append(_literal(body[k]))
            k += 1
    if not parts:
        return ("." if negate else "(?!)"), j + 1
    return ("[^" if negate else "[") + "".join(parts) + "]", j + 1


def _translate(pattern: str, star: str, qmark: str, before_class: str = "") -> str:
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            while i < len(pattern) and pattern[i] == "*":
                i += 1
            out.append(star)
            continue
        if ch == "?":
            out.append(qmark)
            i += 1
            continue
        if ch == "[":
            cls, nxt = _class_regex(pattern, i)
            if cls is not None:
                out.append(before_class + cls)
                i = nxt
                continue
        out.append(re.escape(ch))
        i += 1
    return "".join(out)


def whole_string_regex(pattern: str) -> str:
    """fnmatch-style: the whole string must match; '*' and '?' cross '/'."""
    return "(?s)^" + _translate(pattern, ".*", ".") + r"\z"


def trailing_segments_regex(pattern: str) -> str:
    """Path-glob style: the pattern's segments match the path's last segments one for one."""
    segs = [s for s in pattern.split("/") if s != ""]
    if not segs:
        return r"(?s)^\z.\A"  # matches nothing
    pieces = []
    for k, seg in enumerate(segs):
        last = k == len(segs) - 1
        if seg == "**":
            pieces.append("(?:[^/]*/)*" if not last else "(?:[^/]*/)*[^/]*")
        else:
            pieces.append(_translate(seg, "[^/]*", "[^/]", "(?!/)") + ("" if last else "/"))
    return "(?s)^(?:.*/)?" + "".join(pieces) + r"\z"
