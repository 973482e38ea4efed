-- Latest extraction of each document page with its version count.
SELECT source, page, page_id, text, extracted_at, CAST(versions AS INTEGER) AS versions FROM (
  SELECT *, row_number() OVER (PARTITION BY source, page ORDER BY extracted_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY source, page) AS versions
  FROM doc_pages)
WHERE rn = 1
