"""The corpus pipeline on the smallest tables, with odd rows added, and on a table without rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline


def _folder(source, folder, change):
    for table in ("labels", "benchmark"):
        pq.write_table(pq.read_table(f"{source}/{table}.parquet"), folder / f"{table}.parquet")
    documents = change(pq.read_table(f"{source}/documents.parquet"))
    pq.write_table(documents, folder / "documents.parquet")
    return documents.to_pylist()


def test_every_kept_document_is_written_once(spark, sf0001, tmp_path):
    # Made-up rows for the test: a null text, an empty one, and a copy of a document under a new id.
    def odd(table):
        first = next(r for r in table.to_pylist() if len((r["text"] or "").split()) > 300)
        rows = [first | {"doc_id": 10**6 + i, "text": t} for i, t in enumerate([None, "", first["text"]])]
        return pa.concat_tables([table, pa.Table.from_pylist(rows, schema=table.schema)])

    docs = _folder(sf0001, tmp_path, odd)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(set(ids)) and set(ids) <= {d["doc_id"] for d in docs} and len(ids) > len(docs) / 3
    assert not {10**6, 10**6 + 1, 10**6 + 2} & set(ids)
    ends = [r.start + r.n_tokens for r in sorted(rows, key=lambda r: r.start)]
    assert [0, *ends[:-1]] == sorted(r.start for r in rows)


def test_no_documents(spark, sf0001, tmp_path):
    _folder(sf0001, tmp_path, lambda table: table.slice(0, 0))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
