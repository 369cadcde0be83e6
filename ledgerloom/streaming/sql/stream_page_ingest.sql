SELECT * FROM page_updates
