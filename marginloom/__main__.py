from marginloom.cli import main

raise SystemExit(main())
