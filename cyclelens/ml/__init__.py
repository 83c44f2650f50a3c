"""Machine learning models: scalers, PCA, clustering, forests and the anomaly detector."""
