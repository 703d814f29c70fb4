"""Jobs composed from the operators: staging, warehouse loads, reports and models."""
