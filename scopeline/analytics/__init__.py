"""DataFrame transformations for reports on emissions, scores, suppliers, risks and opportunities."""
