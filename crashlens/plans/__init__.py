"""Job plans composed from the operators: ingest, reports, segmentation, requests."""
