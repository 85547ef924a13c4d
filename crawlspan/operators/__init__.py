"""DataFrame operators over crawl tables: pages, text, links, index, seen set, frontier and reports."""
