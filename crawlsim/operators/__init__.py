"""DataFrame operators over crawl records, titles, word vectors and page vectors."""
