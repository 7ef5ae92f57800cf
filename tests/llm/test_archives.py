import base64
import gzip
import hashlib
import os

import pytest

from skylane.llm import archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, records):
    """An ARC file of made-up records."""
    about = f"{version} 0 test\n{V1 if version == 1 else V2}\n".encode()
    more = b" 200 - - 0 f.arc" if version == 2 else b""
    out = b"filedesc://f.arc 0.0.0.0 20050102030405 text/plain%s %d\n%s\n" % (more, len(about), about)
    for url, date, body in records:
        out += b"%s 1.2.3.4 %s text/html%s %d\n%s\n" % (url, date, more, len(body), body)
    return out


def http(number, payload):
    own = b"X-Record-Id: %d\r\n" % number if number is not None else b""
    return b"HTTP/1.0 200 OK\r\n%sContent-Length: %d\r\n\r\n%s" % (own, len(payload), payload)


def test_records_survive_the_conversion(spark, scratch):
    payloads = [b"same", b"same", b"", b"", b"\r\n\r\nWARC/1.1\r\n\r\n", b"\xff\x00 raw bytes", b"long " * 50_000, b"same", b"no id"]
    records = [(b"http://x/%d" % i, b"20050102030405", http(i if p != b"no id" else None, p)) for i, p in enumerate(payloads)]
    os.mkdir(f"{scratch}/arc")
    with open(f"{scratch}/arc/a.arc", "wb") as f:
        f.write(arc(1, records[:4]))
    with gzip.open(f"{scratch}/arc/b.arc.gz", "wb") as f:
        f.write(arc(2, records[4:] + [(b"dns:x", b"20050102", b"x 1.2.3.4")]))
    archives.arc_to_warc(spark, f"{scratch}/arc", f"{scratch}/warc")
    found = {r["url"]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(payloads) + 1
    for i, payload in enumerate(payloads):
        r = found[f"http://x/{i}"]
        assert (r["payload_bytes"], r["digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        last = max(k for k, p in enumerate(payloads) if p == payload)
        assert r["record_type"] == ("response" if i == last else "revisit")
        assert r["refers"] == (None if i == last else found[f"http://x/{last}"]["record"])
        assert r["date"] == "2005-01-02T03:04:05Z"
    assert (found["dns:x"]["record_type"], found["dns:x"]["date"]) == ("resource", "2005-01-02T00:00:00Z")


def test_broken_archives_are_reported():
    whole = arc(1, [(b"http://x/", b"20050102030405", b"body")])
    with pytest.raises(ValueError, match="declares 4 bytes"):
        list(archives.arc_records(whole[:-3]))
    with pytest.raises(ValueError, match="filedesc"):
        list(archives.arc_records(whole[whole.index(b"http"):]))
    with pytest.raises(ValueError, match="version"):
        list(archives.arc_records(whole.replace(b"\n1 0", b"\n7 0")))
    assert list(archives.arc_records(b"")) == []
