"""Jobs that publish to topics and write to the warehouse. Each can be interrupted at any point and safely rerun."""
