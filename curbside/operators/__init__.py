"""DataFrame operators: containment, cleaning, hulls, clustering, sampling, ids."""
