"""A plain-Python CSV parser following the same rules, for brute-force checks."""

from tablewash.sources.csv_text import NA_TOKENS


def split_records(text: str) -> list[list[str]]:
    """Records as lists of raw field texts (quotes removed)."""
    recs, fields, buf = [], [], []
    i, n = 0, len(text)
    at_field_start = True
    raw_record_empty = True
    while i < n:
        ch = text[i]
        if at_field_start and ch == '"':
            # quoted field
            j = i + 1
            val = []
            closed = False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        val.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                val.append(text[j])
                j += 1
            if not closed:
                # unterminated: the quote is literal text
                buf.append('"')
                i += 1
                at_field_start = False
                raw_record_empty = False
                continue
            buf.extend(val)
            i = j
            at_field_start = False
            raw_record_empty = False
            continue
        if ch == ",":
            fields.append("".join(buf))
            buf = []
            at_field_start = True
            raw_record_empty = False
            i += 1
            continue
        if ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            fields.append("".join(buf))
            if not raw_record_empty:
                recs.append(fields)
            fields, buf = [], []
            at_field_start = True
            raw_record_empty = True
            i += 2 if ch == "\r" else 1
            continue
        buf.append(ch)
        at_field_start = False
        raw_record_empty = False
        i += 1
    if not raw_record_empty:
        fields.append("".join(buf))
        recs.append(fields)
    return recs


def fix_header(names):
    named = [f"Unnamed: {i}" if x == "" else x for i, x in enumerate(names)]
    out = []
    for i, x in enumerate(named):
        before = named[:i].count(x)
        out.append(x if before == 0 else f"{x}.{before}")
    return out


def parse(text: str):
    """(header, [(row_no, values, is_long)]) or None when there is no header."""
    if text.startswith("﻿"):
        text = text[1:]
    recs = split_records(text)
    if not recs:
        return None
    header = fix_header(recs[0])
    rows = [(i, r, len(r) > len(header)) for i, r in enumerate(recs[1:], start=1)]
    return header, rows


def cells(file_id, text):
    parsed = parse(text)
    if parsed is None:
        return []
    header, rows = parsed
    out = []
    for row_no, vals, is_long in rows:
        if is_long:
            continue
        for pos, name in enumerate(header):
            v = vals[pos] if pos < len(vals) else None
            if v is not None and v in NA_TOKENS:
                v = None
            out.append((file_id, row_no, pos + 1, name, v))
    return out
