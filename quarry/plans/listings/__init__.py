"""Short-term rental listings: latest scrape per listing, supply, demand, licensing."""
