"""Reports, views and analytics over Silver and Gold, each a lazy DataFrame."""
