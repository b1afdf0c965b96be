"""Product tables made from folders of compressed shard files."""

import os

import zstandard

from vitrina.plans.shard_files import ingest_shard_files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(text.encode()))


def test_every_row_names_its_folder_file_and_line(spark, tmp_out):
    root = f"{tmp_out}/dump of 2026+1"
    write(f"{root}/a/part 1%.jsonl.zst", '{"nm_id":1}\r\n\r\n{"nm_id":2}\r{bad\n{"nm_id":3,"brand":"\rcut"}\n{"nm_id":4}')
    write(f"{root}/b/c/part 1%.jsonl.zst", '{"nm_id":5}\n')
    write(f"{root}/b/empty.jsonl.zst", "")
    write(f"{root}/top+.jsonl.zst", '\n{"nm_id":6,"brand":"x"}\n')
    products, counts = ingest_shard_files(spark, root, f"{tmp_out}/products")
    assert counts == {"lines": 10, "accepted": 5}
    name = "part 1%.jsonl.zst"
    assert sorted((r.folder, r.file, r.position, r.sku_id, r.brand) for r in products.collect()) == [
        ("", "top+.jsonl.zst", 2, 6, "x"),
        ("a", name, 1, 1, ""),
        ("a", name, 3, 2, ""),
        ("a", name, 7, 4, ""),
        ("b/c", name, 1, 5, ""),
    ]
