"""Builds small PDF files by hand for tests (made-up content)."""

from __future__ import annotations

import zlib


def _esc(s: str) -> str:
    return s.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")


def build(objects: dict[int, bytes], root: int = 1, xref: bool = True, extra_trailer: str = "",
          streams: dict[int, tuple[str, bytes]] | None = None) -> bytes:
    """Assemble ``num -> body`` objects (plus ``num -> (dict, data)`` streams) into a PDF."""
    out = bytearray(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
    offsets = {}
    allnums = sorted(set(objects) | set(streams or {}))
    for num in allnums:
        offsets[num] = len(out)
        if streams and num in streams:
            d, data = streams[num]
            out += f"{num} 0 obj\n<< {d} /Length {len(data)} >>\nstream\n".encode() + data + b"\nendstream\nendobj\n"
        else:
            out += f"{num} 0 obj\n".encode() + objects[num] + b"\nendobj\n"
    size = max(allnums) + 1
    start = len(out)
    if xref:
        out += f"xref\n0 {size}\n0000000000 65535 f \n".encode()
        for n in range(1, size):
            if n in offsets:
                out += f"{offsets[n]:010d} 00000 n \n".encode()
            else:
                out += b"0000000000 65535 f \n"
    out += f"trailer\n<< /Size {size} /Root {root} 0 R {extra_trailer} >>\nstartxref\n{start}\n%%EOF\n".encode()
    return bytes(out)


def content(lines: list[str]) -> bytes:
    body = "BT /F1 10 Tf 12 TL 50 780 Td\n" + "".join(f"({_esc(t)}) Tj T*\n" for t in lines) + "ET\n"
    return body.encode("cp1252")


def simple_pdf(pages: list[list[str]], annots: dict[int, str] | None = None, flate: bool = False,
               declared: int | None = None) -> bytes:
    """One page per entry of ``pages``; ``annots[i]`` is raw /Annots value text for page i (1-based).

    Objects: 1 catalog, 2 pages, 3 font, then per page a page object and its
    content stream; annotation objects may be given as extra raw objects.
    """
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>",
               3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"}
    streams = {}
    kids = []
    num = 10
    for i, lines in enumerate(pages, start=1):
        page_num, content_num = num, num + 1
        num += 2
        kids.append(f"{page_num} 0 R")
        ann = f" /Annots {annots[i]}" if annots and i in annots else ""
        objects[page_num] = f"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 612 792] /Contents {content_num} 0 R{ann} >>".encode()
        data = content(lines)
        if flate:
            streams[content_num] = ("/Filter /FlateDecode", zlib.compress(data))
        else:
            streams[content_num] = ("", data)
    count = declared if declared is not None else len(pages)
    objects[2] = (f"<< /Type /Pages /Kids [{' '.join(kids)}] /Count {count} "
                  f"/Resources << /Font << /F1 3 0 R >> >> >>").encode()
    return objects, streams


def make(pages, annots=None, flate=False, declared=None, extra: dict[int, bytes] | None = None) -> bytes:
    objects, streams = simple_pdf(pages, annots, flate, declared)
    if extra:
        objects.update(extra)
    return build(objects, streams=streams)
