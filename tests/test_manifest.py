"""File hashes are the same whether a file is read at once or in pieces."""

import hashlib

from quayside.sources import manifest
from quayside.sources.manifest import file_manifest


def test_large_files_are_hashed_in_pieces(spark, tmp_path):
    contents = {"empty.csv": b"", "small.csv": b"a,b\n", "part 1/large%20.csv": b"0123456789" * (manifest.PIECE_BYTES // 8)}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = sorted((name, len(content), hashlib.sha256(content).hexdigest()) for name, content in contents.items() if content)
    # The reader refuses files above its limit, as it does above 2 GiB by itself.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        rows = file_manifest(spark, str(tmp_path), whole_file_bytes=1000).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted((r.file, r.bytes, r.sha256) for r in rows) == expected
