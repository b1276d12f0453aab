"""Jobs that discover crawl targets: states, cities, their URLs and unfetched pages."""
