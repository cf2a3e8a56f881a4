"""DataFrame-to-DataFrame jobs: staging, intermediate and mart models, reports, quality and the fraud model."""
