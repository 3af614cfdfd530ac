"""The shop's jobs as DataFrame plans: cleaning, quality checks, features,
segmentation, lifetime value, clustering, reports and the pipeline stages."""
