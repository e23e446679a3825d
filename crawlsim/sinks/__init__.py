"""Writers: record collections, page vectors, models and similarity reports."""
