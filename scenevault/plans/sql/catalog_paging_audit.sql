SELECT harvest_id, n_pages, n_entries, announced AS hits, verdict FROM harvest_verdicts
