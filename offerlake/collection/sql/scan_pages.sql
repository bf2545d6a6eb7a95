SELECT DISTINCT execution_id, source_index, page, source, run_ts, collected_at, status, final_url,
       strlen(html) AS html_bytes
FROM offer_pages
WHERE page BETWEEN 1 AND 5
  AND source IN ('https://www.vitrine.example/ofertas?category=MLB1051',
                 'https://www.vitrine.example/ofertas?category=MLB1648',
                 'https://www.vitrine.example/ofertas?category=MLB5726')
