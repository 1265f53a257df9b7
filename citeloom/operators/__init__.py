"""Graph operators over current papers: edges, two-hop paths, closure,
co-citation, degree profiles, components, ranking and sketches."""
