SELECT collection_id, month_start, hits, carried_in FROM month_hits
