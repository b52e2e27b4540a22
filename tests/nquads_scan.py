"""A plain character-by-character N-Quads line reader, written independently of the Spark
parser, to check ingest row by row."""

from __future__ import annotations

import re

ESC = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
IRI_BAD = set('<>"{}|^`\\') | {chr(c) for c in range(0x21)}
LABEL_FIRST = re.compile(r"[\w]", re.UNICODE)


def _unescape(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\":
            out.append(c)
            i += 1
            continue
        nxt = s[i + 1]
        if nxt in ESC:
            out.append(ESC[nxt])
            i += 2
        elif nxt == "u" and re.fullmatch(r"[0-9A-Fa-f]{4}", s[i + 2:i + 6] or "x"):
            cp = int(s[i + 2:i + 6], 16)
            if 0xD800 <= cp <= 0xDBFF and s[i + 6:i + 8] == "\\u" and re.fullmatch(
                r"[dD][c-fC-F][0-9A-Fa-f]{2}", s[i + 8:i + 12] or "x"
            ):
                lo = int(s[i + 8:i + 12], 16)
                out.append(chr(0x10000 + ((cp - 0xD800) << 10) + (lo - 0xDC00)))
                i += 12
            elif 0xD800 <= cp <= 0xDFFF:
                out.append(s[i:i + 6])
                i += 6
            else:
                out.append(chr(cp))
                i += 6
        elif nxt == "U" and re.fullmatch(r"[0-9A-Fa-f]{8}", s[i + 2:i + 10] or "x"):
            cp = int(s[i + 2:i + 10], 16)
            out.append(chr(cp) if cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF else s[i:i + 10])
            i += 10
        else:
            out.append(s[i:i + 2])
            i += 2
    return "".join(out)


def _iri(line, i):
    j = i + 1
    while j < len(line) and line[j] != ">":
        c = line[j]
        if c == "\\":
            if line[j + 1:j + 2] == "u" and re.fullmatch(r"[0-9A-Fa-f]{4}", line[j + 2:j + 6]):
                j += 6
                continue
            if line[j + 1:j + 2] == "U" and re.fullmatch(r"[0-9A-Fa-f]{8}", line[j + 2:j + 10]):
                j += 10
                continue
            return None
        if c in IRI_BAD:
            return None
        j += 1
    if j >= len(line):
        return None
    return line[i + 1:j], j + 1


def _term(line, i):
    c = line[i] if i < len(line) else ""
    if c == "<":
        got = _iri(line, i)
        if got is None:
            return None
        return ("iri", got[0], None, None), got[1]
    if line.startswith("_:", i):
        j = i + 2
        if j >= len(line) or not (line[j].isalnum() or line[j] in "_:"):
            return None
        k = j + 1
        while k < len(line) and (
            line[k].isalnum() or line[k] in "_:-.·" or "\u0300" <= line[k] <= "\u036f"
        ):
            k += 1
        while line[k - 1] == ".":
            k -= 1
        return ("bnode", line[j:k], None, None), k
    if c == '"':
        j = i + 1
        while j < len(line) and line[j] != '"':
            if line[j] in "\n\r":
                return None
            j += 2 if line[j] == "\\" else 1
        if j >= len(line):
            return None
        text = _unescape(line[i + 1:j])
        j += 1
        if line.startswith("@", j):
            m = re.match(r"@([A-Za-z]+(?:-[A-Za-z0-9]+)*)", line[j:])
            if not m:
                return None
            return ("literal", text, m.group(1), None), j + m.end()
        if line.startswith("^^", j):
            got = _iri(line, j + 2) if line.startswith("<", j + 2) else None
            if got is None:
                return None
            return ("literal", text, None, got[0]), got[1]
        return ("literal", text, None, None), j
    return None


def read_line(line: str):
    """(reason, n_terms, terms): reason None for a quad."""
    if re.fullmatch(r"[ \t\r]*(#.*)?", line, re.S):
        return "empty", 0, None
    i = 0
    while i < len(line) and line[i] in " \t\r":
        i += 1
    terms = []
    while True:
        got = _term(line, i)
        if got is None:
            break
        terms.append(got[0])
        i = got[1]
        j = i
        while j < len(line) and line[j] in " \t":
            j += 1
        if j == i or j >= len(line) or line[j] == ".":
            break
        i = j
    rest = line[i:]
    closed = bool(terms) and re.fullmatch(r"[ \t]*\.[ \t\r]*(#.*)?", rest, re.S)
    if closed and len(terms) == 4:
        return None, 0, terms
    if closed:
        return "arity", len(terms), None
    return "syntax", 0, None
