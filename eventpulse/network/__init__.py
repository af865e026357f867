"""Graph jobs on the bipartite network of contributors and repos."""
